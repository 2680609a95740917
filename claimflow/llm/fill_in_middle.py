"""Turn documents into fill-in-the-middle training examples with counted regular expressions.

A text is cut into a prefix, a middle and a suffix at two places drawn from a hash
of its id, and the parts are put in another order between three marks, so that a
model learns to write a middle between what surrounds it. ``regexp_count`` counts the
code points; a pattern made for each row, with possessive groups of exactly so many
code points, then captures all three parts in one match.

Everything runs as native column expressions, with one pass over the rows and no shuffle.

A text stays as it is (form ``plain``) if it is empty, already contains a mark, or is
drawn to stay. Null texts count as empty. A null id is drawn like an empty id. Repeated
rows give repeated, equal results. Columns other than the id and the text are not read.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
UNIT = "(?s:.)"
# The parts of an example, by their marks, in each order.
PREFIX_FIRST_FORM = rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z"
SUFFIX_FIRST_FORM = rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z"


def _draws(seed: int) -> list[Column]:
    """Four numbers of 32 bits from a hash of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]


def _units(count: Column) -> Column:
    """A pattern group of exactly ``count`` code points that never gives any back."""
    return F.concat(F.lit(f"({UNIT}{{"), count.cast("string"), F.lit("}+)"))


def fill_in_middle(docs: DataFrame, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """Every document as ``doc_id, text, n, form, prefix_chars, middle_chars, output``.

    ``n`` and the two lengths count code points; the lengths are null for ``plain`` texts. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
        *(draw.alias(f"draw_{k}") for k, draw in enumerate(_draws(seed))))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("n") == 0) | marked | (F.col("draw_2") % 100 >= 100 - plain_percent), "plain").when(
        F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    one, other = F.col("draw_0") % (F.col("n") + 1), F.col("draw_1") % (F.col("n") + 1)
    cut = drawn.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("start"), F.greatest(one, other).alias("end"))
    changed = F.col("form") != "plain"
    pattern = F.concat(F.lit(r"\A"), _units(F.col("start")), _units(F.col("end") - F.col("start")), F.lit(rf"({UNIT}*+)\z"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    return cut.select(
        "doc_id", "text", "n", "form", F.when(changed, F.col("start")).alias("prefix_chars"),
        F.when(changed, F.col("end") - F.col("start")).alias("middle_chars"),
        F.when(changed, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"))


def restore_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that an example was made from, found by its marks alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    return F.when(form == "psm", F.regexp_replace(output, PREFIX_FIRST_FORM, "$1$3$2")).when(
        form == "spm", F.regexp_replace(output, SUFFIX_FIRST_FORM, "$2$3$1")).otherwise(output)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's example and of the text rebuilt from it."""
    return fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"))
