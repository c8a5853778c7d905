"""Fill-in-the-middle training texts, as DataFrame expressions.

A text is counted in units, where a run of letters is one unit and any other
character another. Two cuts between units part it into prefix, middle and
suffix. The pieces are then put in an order that lets a model, which writes from
left to right, learn to write the middle last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_UNIT = "[A-Za-z]+|[^A-Za-z]"
_PSM = f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"
_SPM = f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"


def _draw(at: int, seed: int) -> Column:
    """The ``at``-th number that a document's id gives, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * at + 1, 8), 16, 10).cast("long")


def _pieces(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; null where it is plain."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = form == "psm", form == "spm"
    return (F.when(psm, parts[1]).when(spm, parts[2]), F.when(psm | spm, parts[3]),
            F.when(psm, parts[2]).when(spm, parts[1]))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange the texts of ``docs`` for fill-in-the-middle training.

    Takes ``doc_id`` and ``text`` and leaves other columns out. Returns a row for
    each row: ``doc_id``, ``text``, ``n`` (units), ``form``, ``output`` and the
    lengths ``prefix_chars`` and ``middle_chars``. The form is ``psm`` (prefix,
    suffix, middle), for ``spm_percent`` of those rearranged ``spm`` (suffix first),
    or ``plain`` (unchanged, without lengths): ``plain_percent`` of the texts, empty and
    null ones, and those that already hold a marker. Cuts and form depend on
    ``doc_id`` and ``seed`` only, so repeated rows get the same result; null ids
    count as one id.

    One match cuts the text. Its pattern, made for each row, takes a counted
    number of units for the prefix and another for the middle. The counts are
    possessive, so the match never goes back and long texts need no deep stack.
    """
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "n", F.regexp_count("text", F.lit(_UNIT)).cast("long"))
    cuts = [_draw(at, seed) % (F.col("n") + 1) for at in (0, 1)]
    marked = F.col("text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    form = (F.when((F.col("n") == 0) | marked | (_draw(2, seed) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(3, seed) % 100 < spm_percent, "spm").otherwise("psm"))
    formed = counted.select("*", form.alias("form"), F.least(*cuts).alias("_from"), F.greatest(*cuts).alias("_to"))

    def group(units: Column) -> Column:
        return F.concat(F.lit(f"((?:{_UNIT}){{"), units.cast("string"), F.lit("}+)"))

    pattern = F.concat(F.lit(r"(?s)\A"), group(F.col("_from")), group(F.col("_to") - F.col("_from")), F.lit("(.*)"))
    order = F.when(F.col("form") == "psm", _PSM).otherwise(_SPM)
    arranged = formed.withColumn("output", F.when(F.col("form") == "plain", F.col("text"))
                                 .otherwise(F.regexp_replace("text", pattern, order)))
    prefix, middle, _ = _pieces(F.col("output"), F.col("form"))
    return arranged.select("doc_id", "text", "n", "form", "output", F.length(prefix).cast("long").alias("prefix_chars"),
                           F.length(middle).cast("long").alias("middle_chars"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    return F.when(form == "plain", output).otherwise(F.concat(*_pieces(output, form)))
