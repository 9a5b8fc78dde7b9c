"""Quality rules whose thresholds limit how many good documents they reject.

Every document gets a few measures, such as the share of its words that stand
in repeated phrases. A rule rejects documents whose measure exceeds a cutoff.
Cutoffs are chosen per stratum on labelled documents: one is allowed if the
hypothesis that it rejects a share RISK or more of the stratum's good documents
is refuted by the exact binomial distribution. A measure's cutoffs are tried in
a fixed order, from the one that rejects least on, up to the first that can't be
refuted, so they need no correction among themselves; the level is divided by
the number of measures and strata (Bonferroni). Hence, with the confidence asked
for, every rule in use keeps to its share of the risk in every stratum. Among the allowed
cutoffs, the one that best parts bad from good documents is used, and none
where no cutoff parts them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storing import stored

#: Share of a stratum's good documents that all rules together may reject, and the chance that they reject more.
RISK, ERROR = 0.05, 0.05
#: A cutoff must reject so many times the share of bad documents than of good ones.
GAIN = 5.0
#: Cutoffs tried for each measure; a measure over the last one counts as that one.
STEPS = 40

#: Character classes of patterns.
WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: (measure, numerator, denominator, width of a step)
MEASURES = (("symbols", "n_symbols", "n_words", 0.05), ("repeated_lines", "n_dup_lines", "n_lines", 0.025),
            ("repeated_words", "n_repeat_words", "n_words", 0.025), ("marks", "n_marks", "n_words", 0.05),
            ("capitals", "n_capitals", "word_chars", 0.025), ("word_length", "word_chars", "n_words", 0.5))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that stand in a 3-word window found twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"]
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                         lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        places = F.flatten(F.transform(twice, lambda i: _let(
            F.get(ordered, i)["at"], lambda at: F.array(at, at + 1, at + 2))))
        return F.size(F.array_distinct(places))

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(windows), covered))


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs without the text, with counts of its words, characters, lines and so on (all long)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counted = {
        "n_words": _let(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"))),
        "n_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
    }
    kept = [c for c in docs.columns if c not in {text_column, "word_chars", "n_dup_lines", "n_repeat_words", *counted}]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], *[c.alias(name) for name, c in counted.items()])
    return rows.select(
        *[F.col(f"`{c}`") for c in kept], F.col("n_words.n").cast("long").alias("n_words"),
        F.col("n_words.chars").cast("long").alias("word_chars"),
        *[F.col(c).cast("long").alias(c) for c in ("n_symbols", "n_marks", "n_capitals")],
        F.col("n_lines.n").cast("long").alias("n_lines"),
        (F.col("n_lines.n") - F.col("n_lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("n_words.repeated").cast("long").alias("n_repeat_words"))


def fails_base_rules(fewest_words: int = 50, most_repeated: int = 50) -> Column:
    """Whether a measured text is too short, or more than most_repeated % of its words repeat."""
    return (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def _steps() -> Column:
    """(measure, step) of every measure of a row; a cutoff k rejects steps above k."""
    return F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 F.least(F.coalesce(F.ceil(F.try_divide(F.col(a), F.col(b)) / width), F.lit(0)), F.lit(STEPS)).cast("int").alias("step"))
        for name, a, b, width in MEASURES])


def binomial_tail(wrong: Column, total: Column, share: float) -> Column:
    """Natural logarithm of the chance of at most `wrong` hits in `total` draws that hit with chance `share`."""
    odds = math.log(share) - math.log1p(-share)
    first = total * math.log1p(-share)
    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((total - i + 1) / i) + odds
        high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(wrong > 0, F.sequence(F.lit(1).cast("long"), wrong)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda state: state["sum"])


def choose_cutoffs(labelled: DataFrame, stratum: str, good: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, measure, cutoff) for the measured rows of labelled; good is a boolean column.

    Only pairs of stratum and measure that have an allowed and useful cutoff are returned.
    """
    share = risk / len(MEASURES)
    cells = labelled.where(F.col(good).isNotNull()).select(
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col(good).cast("boolean").alias("good"),
        F.explode(_steps()).alias("m")).groupBy("stratum", "m.measure", "m.step").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    group = Window.partitionBy("stratum", "measure")
    above = group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    strata = cells.select(F.count_distinct("stratum").alias("strata"))
    tested = cells.select("stratum", "measure", F.col("step").alias("cutoff"),
                          F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_out"),
                          F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_out"),
                          F.sum("good").over(group).alias("goods"), F.sum("bad").over(group).alias("bads"))
    # a stricter cutoff rejects no fewer good documents, so all before an allowed one are allowed too
    tries = F.greatest(strata.scalar(), F.lit(1)) * len(MEASURES)
    # more wrong rejections than the share allows on average can't refute the hypothesis
    possible = (F.col("good_out") <= share * F.col("goods")) & (F.col("bad_out") > 0)
    gain = F.col("bad_out") / F.col("bads") - GAIN * F.col("good_out") / F.col("goods")
    return (tested.where(possible & (gain > 0))
            .where(binomial_tail(F.col("good_out"), F.col("goods"), share) <= F.log(F.lit(error) / tries))
            .groupBy("stratum", "measure").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff")))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str, verdict: str = "accepted") -> DataFrame:
    """measured with a boolean column that is false where a rule of the row's stratum rejects it.

    Rows of a stratum without cutoffs are accepted.
    """
    rules = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("__rules"))
    over = F.exists(_steps(), lambda m: F.coalesce(m["step"] > F.try_element_at(F.col("__rules"), m["measure"]), F.lit(False)))
    rows = measured.join(rules, F.coalesce(measured[stratum].cast("string"), F.lit("")) == rules["stratum"], "left")
    return rows.select(*[measured[c] for c in measured.columns if c != verdict], (~over).alias(verdict))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Counts, base_failed and kept for every row of docs.

    labels holds 1 for good and 0 for bad documents; ids that it lacks, or has
    with a null, are judged only. An id labelled more than once counts as good
    if any label says so. Rows that repeat an id are each judged and counted.
    """
    measured = stored(measure_texts(docs.select(id_column, F.col(stratum).alias("stratum"), text_column), text_column))
    known = labels.groupBy(id_column).agg((F.max(label_column) > 0).alias("good"))
    labelled = measured.where(~fails_base_rules()).join(known, id_column)
    judged = apply_cutoffs(measured, stored(choose_cutoffs(labelled, "stratum", "good")), "stratum")
    return judged.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails_base_rules().alias("base_failed"), (~fails_base_rules() & F.col("accepted")).alias("kept"), "stratum")
