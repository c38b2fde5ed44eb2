"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bit ``i`` is set when rule ``i`` fails. A policy is a
named list of rules, so changing a policy, comparing two versions or asking
what a rule costs are bitwise operations on the ledger, not new scans of text.

A null text counts as a text without words. Documents are judged one by one:
repeated rows get the same result, an empty table gives an empty ledger, and
columns of the input that clash with the ledger's names are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.windows import after, hashed_windows

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_shouts", "n_same_words", "n_bars")


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; ``fails`` is true for a bad document."""

    name: str
    fails: str


#: Order fixes the bits; append new rules at the end so that stored ledgers stay readable.
RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeats_itself", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_shouts > 10 * n_words"),
    Rule("stuck_word", "100 * n_same_words > 10 * n_words"),
    Rule("table_debris", "100 * n_bars > 10 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines"),
    Rule("odd_word_length", "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)"),
)

#: Policy versions; "base" holds only the two rules that every later version keeps.
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "v1": tuple(r.name for r in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = POLICIES[policy]
    return sum(1 << i for i, r in enumerate(RULES) if r.name in names)


def covered_words(starts: Column) -> Column:
    """How many words lie inside five-word windows that start at the sorted positions ``starts``."""
    steps = F.arrays_zip(starts.alias("this"), after(starts).alias("next"))
    return F.aggregate(steps, F.lit(0.0), lambda n, s: n + F.least(
        F.lit(float(WINDOW)), F.coalesce(s["next"].cast("double") - s["this"].cast("double"), F.lit(float(WINDOW)))) *
        F.when(s["this"].isNull(), F.lit(0.0)).otherwise(F.lit(1.0)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every rule to ``docs``, each a long.

    Windows are compared by 64-bit hashes inside the document's own row, so
    nothing is shuffled; only documents with a repeated window sort theirs.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), BLANK), lambda w: w != "")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.drop(*MEASURES).withColumns({"_words": words, "_lines": lines})
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    out = out.withColumn("_windows", hashed_windows(F.col("_hashes"), WINDOW))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    out = out.withColumns({"_before": F.concat(F.slice("_sorted", 1, 1), F.col("_sorted")),
                           "_after": after(F.col("_sorted"))})
    neighbours = F.arrays_zip(F.col("_sorted").alias("s"), F.col("_before").alias("b"), F.col("_after").alias("a"))
    twice = F.filter(neighbours, lambda x: ((x["s"]["h"] == x["b"]["h"]) & (x["s"]["i"] != x["b"]["i"]))
                     | (x["s"]["h"] == x["a"]["h"]))
    out = out.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["s"]["i"])))
    count = lambda pattern: F.coalesce(F.regexp_count(F.col(text), F.lit(pattern)), F.lit(0)).cast("long")
    pairs = F.arrays_zip(F.col("_hashes").alias("this"), after(F.col("_hashes")).alias("next"))
    same = F.size(F.filter(pairs, lambda x: x["this"] == x["next"]))
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count("[#*$%&|<>]"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered_words(F.col("_starts")), F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_shouts": count("!!"),
        "n_same_words": same.cast("long"),
        "n_bars": count(r" \| "),
    }).drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_before",
            "_after", "_starts")


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements plus ``failures``, the bitmask of failed rules, for every document."""
    bits = sum((F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)),
               F.lit(0))
    return measure(docs, text).withColumn("failures", bits.cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that fail no rule of the policy, with their columns as they are.

    The verdict passes through a generator, as Spark would copy all
    measurements into a plain filter once for every use.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return apply_policy(build_ledger(rows), policy) \
        .select(F.explode_outer(F.when(F.col("kept"), F.array(F.struct("row")))).alias("good")) \
        .where("good is not null").select("good.row.*")


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents it rejects, and those that no other rule would reject.

    One pass over the ledger; the result has one row per rule.
    """
    mask = policy_mask(policy)
    hits = F.col("failures").bitwiseAND(F.lit(mask))
    rows = []
    for i, r in enumerate(RULES):
        if mask >> i & 1:
            rows.append(F.struct(F.lit(r.name).alias("rule"),
                                 F.count_if(hits.bitwiseAND(F.lit(1 << i)) != 0).alias("n_rejected"),
                                 F.count_if(hits == (1 << i)).alias("n_only_this")))
    return ledger.agg(F.array(*rows).alias("r")).select(F.inline("r"))
