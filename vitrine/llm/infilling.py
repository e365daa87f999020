"""Fill-in-the-middle training texts: a text cut into prefix, middle and suffix, with the middle moved to the end.

A text consists of units: runs of ASCII letters, and every other character by itself.  ``regexp_count`` gives their
number n.  Two cut points a <= b from 0 to n follow from the document's id, and one match of a pattern made for that
row, ``(unit{a})(unit{b-a})(rest)``, captures the three parts.  Its quantifiers are possessive: a unit, once taken,
is never given back, so matching takes one pass and no stack, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table

UNIT = "(?:[A-Za-z]+|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Units are counted in blocks of this many, so that a long text is not held as one object for each unit.
BLOCK = 1000


def count_units(text: Column) -> Column:
    r"""How many units a text has: its full blocks, found one after the other (``\G``), and the units behind them."""
    block = f"(?:{UNIT}{{{BLOCK}}}+)"
    behind = F.regexp_replace(text, F.lit(rf"\A{block}++"), F.lit(""))
    return F.regexp_count(text, F.lit(rf"\G{block}")).cast("long") * BLOCK + F.regexp_count(behind, F.lit(UNIT))


def random_numbers(key: Column, seed: int = 1) -> list[Column]:
    """Eight numbers from 0 to 2**32 - 1 that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(8)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, text, n, form, output``: every row's text and its training form.

    Of the texts, ``plain_percent`` stay as they are (``plain``); so do empty ones and those that hold a marker.  Of the
    others, ``suffix_first_percent`` become ``<S>suffix<P>prefix<M>middle`` (``spm``) and the rest
    ``<P>prefix<S>suffix<M>middle`` (``psm``).  A null text counts as empty, a null id as an empty one.  Rows with the same
    id and text get the same output.  Other columns of ``docs`` are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", count_units(F.col("text")))
    one, two, three, four, *_ = random_numbers(F.col("doc_id"), seed)
    cuts = [h % (F.col("n") + 1) for h in (one, two)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (three % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    planned = texts.select("*", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    times = lambda n: F.concat(F.lit(f"({UNIT}{{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), times(F.col("a")), times(F.col("b") - F.col("a")), F.lit(r"((?s:.*))\z"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return planned.select("doc_id", "text", "n", "form", output.alias("output"))


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a training text that is not plain; each marker occurs in it once."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    first = form == "spm"
    prefix = F.when(first, between(PREFIX, MIDDLE)).otherwise(between(PREFIX, SUFFIX))
    suffix = F.when(first, between(SUFFIX, PREFIX)).otherwise(between(SUFFIX, MIDDLE))
    return prefix, F.substring_index(output, MIDDLE, -1), suffix


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made from."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(output, form)))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's training form: lengths of its parts, and digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    output, form = F.col("output"), F.col("form")
    prefix, middle, _ = parts(output, form)
    length = lambda part: F.when(form != "plain", F.length(part).cast("long"))
    return made.select("doc_id", "n", "form", length(prefix).alias("prefix_chars"), length(middle).alias("middle_chars"),
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))
