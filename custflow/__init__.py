"""custflow: retail customer analytics on Spark.

From raw invoice lines the package builds a cleaned star schema, monthly cohort
retention, recency-frequency-monetary (RFM) segments and behavioural features,
fits purchase and spend models for lifetime value, scores the risk of lapsing,
and combines them into recommended retention actions. Every step is a
DataFrame-in, DataFrame-out function; jobs in ``custflow.plans`` chain them and
store the results as catalog tables.
"""

__version__ = "0.1.0"
