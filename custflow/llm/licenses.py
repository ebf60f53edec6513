"""Licences of the files of source trees, from their own notices or the nearest directory above.

1. Whole files and licence texts become sparse TF-IDF vectors. A text is likely
   if its cosine with a file is as high as that of any file of this length that
   holds it, so a notice counts wherever it stands in a file of any size.
2. Likely texts are looked up word for word, which tells related
   licences apart. An occurrence within a longer one belongs to the longer text.
3. Files without a notice take what the licence files in the nearest directory
   above carry. That directory is looked up once per directory, not per file.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custflow.session import cut_lineage

LICENSE_FILE = r"(?i)^(licen[sc]e|copying)(\.txt|\.md)?$"
# Rounding in sums of weights.
_SLACK = 1e-9
# Range of the numbers that words are hashed to.
_WORD_NUMBERS = 1 << 30


def spaced_words(text: Column) -> Column:
    """The runs of ASCII letters and digits of ``text`` in lower case, a blank before and after each."""
    return F.concat(F.lit(" "), F.trim(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))), F.lit(" "))


def word_list(spaced: str) -> Column:
    return F.split(F.trim(F.col(spaced)), " ")


def word_counts(documents: DataFrame, key: str) -> DataFrame:
    """How often each word stands in each of ``documents`` (``key``, words): one row (``key``, word, tf) per document and distinct word.

    Each word is given as a number, its hash. Words of the same number count as
    one, in files and texts alike, so a file still has all that a text it holds has.
    """
    listed = documents.where(F.col("words").isNotNull()).select(key, word_list("words").alias("listed"))
    counted = HashingTF(inputCol="listed", outputCol="counts", numFeatures=_WORD_NUMBERS).transform(listed)
    counts = F.unwrap_udt("counts")
    return counted.select(key, F.inline(F.arrays_zip(counts["indices"].alias("word"), counts["values"].alias("tf"))))


def rarities(texts: DataFrame) -> DataFrame:
    """(word, rarity) of the words of ``texts`` (text_id, words): the fewer texts have a word, the more it weighs."""
    held = word_counts(texts, "text_id").groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return held.crossJoin(texts.agg(F.count(F.lit(1)).alias("n"))).select("word", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("rarity"), "n")


def tfidf_vectors(documents: DataFrame, key: str, rarity: DataFrame) -> DataFrame:
    """TF-IDF vectors of ``documents`` (``key``, words; no key twice): one row (``key``, word, weight, length) per distinct word.

    The weights of a document have length 1; ``length`` is what they were
    divided by. Words that ``rarity`` doesn't list weigh as ones of no text.
    """
    unlisted = rarity.agg(F.coalesce(F.log(1 + F.max("n")) + 1, F.lit(1.0)).alias("unlisted"))
    raw = (word_counts(documents, key).join(rarity.drop("n"), "word", "left").crossJoin(unlisted)
           .select(key, "word", (F.col("tf") * F.coalesce("rarity", "unlisted")).alias("raw")))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.withColumn("length", length).select(key, "word", (F.col("raw") / F.col("length")).alias("weight"), "length")


def likely_texts(files: DataFrame, texts: DataFrame) -> DataFrame:
    """(row_id, text_id) of the ``texts`` (text_id, words) that are as near to a file of ``files`` (row_id, words) as one it holds must be.

    Nearness is the cosine of their TF-IDF vectors. A file that holds a text has
    each of its words at least as often, so their cosine is at least the text's
    length divided by the file's: no text that occurs is lost, however much else
    a file holds.
    """
    rarity = rarities(texts)
    of_files = tfidf_vectors(files, "row_id", rarity).withColumnRenamed("length", "file_length")
    of_texts = tfidf_vectors(texts, "text_id", rarity).withColumnsRenamed({"weight": "text_weight", "length": "text_length"})
    return (of_files.join(of_texts, "word").groupBy("row_id", "text_id", "file_length", "text_length")
            .agg(F.sum(F.col("weight") * F.col("text_weight")).alias("cosine"))
            .where(F.col("cosine") >= F.col("text_length") / F.col("file_length") * (1 - _SLACK)).select("row_id", "text_id"))


def own_licenses(files: DataFrame, texts: DataFrame) -> DataFrame:
    """(row_id, license): what the texts that occur in each of ``files`` (row_id, words) stand for.

    ``texts`` has text_id, words and names, the licences that the text marks.
    """
    wanted = texts.select("text_id", "names", F.col("words").alias("text"))
    checked = (files.join(likely_texts(files, texts), "row_id").join(wanted, "text_id").where(F.contains("words", "text"))
               .select("row_id", "names", word_list("words").alias("held"), word_list("text").alias("wanted")))
    length = F.size("wanted")
    starts = F.filter(F.sequence(F.lit(1), F.size("held") - length + 1),
                      lambda i: (F.get("held", i - 1) == F.get("wanted", F.lit(0))) & (F.slice("held", i, length) == F.col("wanted")))
    found = checked.select("row_id", "names", length.alias("length"), F.explode(starts).alias("start"))
    # Every earlier row starts before this one, or at the same word and is longer: one that reaches as far contains it.
    earlier = Window.partitionBy("row_id").orderBy("start", F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    return (found.withColumn("reach", F.max(end).over(earlier)).where(F.col("reach").isNull() | (F.col("reach") < end))
            .select("row_id", F.explode("names").alias("license")).distinct())


def nearest_licenses(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """Per row of ``directories`` (directory) the nearest one, itself or above, that ``licensed`` (directory, licenses) lists.

    Returns directory, inherited_from and licenses; directories below no listed one have no row.
    """
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("path")))
    steps = directories.select("directory", F.explode(above).alias("step"))
    return (steps.join(licensed.withColumnRenamed("directory", "inherited_from"), F.col("step.path") == F.col("inherited_from"))
            .groupBy("directory").agg(F.max_by(F.struct("inherited_from", "licenses"), "step.depth").alias("nearest"))
            .select("directory", "nearest.*"))


def scan_licenses(files: DataFrame, texts: DataFrame) -> DataFrame:
    """Licences of ``files`` (file_id, path, content) by the texts of ``texts`` (name, text).

    One row per file and licence: file_id, path, license and inherited_from,
    the directory whose licence files decided ('' for the top), NULL for a
    file's own notice. A file without a licence has one row with ``license``
    NULL; inherited_from still names a directory whose licence files carry none
    of the texts.

    NULL content carries nothing, and a NULL path has no directory. Texts
    without words are ignored; equal texts mark all their licences. Repeated
    rows each give their rows. An empty table of files gives no rows, one of
    texts no licences. Other columns are ignored.
    """
    marks = (texts.select("name", spaced_words(F.col("text")).alias("words")).where(F.length(F.trim("words")) > 0)
             .groupBy("words").agg(F.collect_set("name").alias("names")).withColumn("text_id", F.xxhash64("words")))
    name = F.substring_index("path", "/", -1)
    directory = F.when(F.contains("path", F.lit("/")), F.expr("left(path, length(path) - length(substring_index(path, '/', -1)) - 1)")).when(F.col("path").isNotNull(), "")
    stored = cut_lineage(files.select(F.monotonically_increasing_id().alias("row_id"), "file_id", "path", directory.alias("directory"),
                                      F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)).alias("is_license"), spaced_words(F.col("content")).alias("words")))
    own = cut_lineage(own_licenses(stored.select("row_id", "words"), marks))
    placed = stored.drop("words").join(own, "row_id", "left")
    licensed = placed.where("is_license").groupBy("directory").agg(F.collect_set("license").alias("licenses"))  # no more than there are names
    bare = placed.where("license is null")
    nearest = nearest_licenses(bare.select("directory").distinct(), licensed)
    inherited = bare.drop("license").join(nearest, "directory", "left").select(
        "file_id", "path", F.explode_outer("licenses").alias("license"), "inherited_from")
    noticed = placed.where("license is not null").select("file_id", "path", "license", F.lit(None).cast("string").alias("inherited_from"))
    return noticed.unionByName(inherited)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all source files."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/source_files.parquet"), spark.read.parquet(f"{data_dir}/license_texts.parquet"))
