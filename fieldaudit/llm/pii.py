"""Personal data: find and redact e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (number ranges, digit counts, card checksums) give
the certain spans. Wider generators propose more candidates; boosted trees
score them by format, context and check, and those above their kind's
calibrated threshold are added. The trees learn from the corpus: a candidate
whose normalised form passes its check is a positive example, any other a
negative one, however common its form is.

Positions count characters, ends exclusive. A null or empty text has no spans,
repeated rows get equal ones, and an empty table gives an empty result. The
columns ``certain``, ``spans`` and ``candidates`` replace input columns of those names.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers match the same text as plain ones here and need no backtracking.
STRICT = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"[A-Za-z0-9._%+-]++(?:@| @ | ?(?:\(at\)|\[at\]) ?)[A-Za-z0-9-]++(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9]{4}[ .-]?[0-9]{4}[ .-]?[0-9]{4}[ .-]?[0-9]{2,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
FEATURES = ("kind", "digits", "length", "separators", "sign", "before", "after", "check")
PRECISION = 0.95
_MARK = "\u0001"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost matches as structs of start, kind number, end and matched string."""
    clean = F.when(F.contains(text, F.lit(_MARK)), F.replace(text, F.lit(_MARK), F.lit("\u0002"))).otherwise(text)
    parts = F.split(F.regexp_replace(clean, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    item = "struct<start:int,kind:int,end:int,said:string>"
    state = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.array().cast(f"array<{item}>").alias("found"))
    span = lambda a, p: F.struct(a["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                 (a["at"] + F.length(p)).alias("end"), p.alias("said"))
    return F.aggregate(parts, state, lambda a, p: F.struct(
        (a["at"] + F.length(p)).alias("at"), (~a["hit"]).alias("hit"),
        F.when(a["hit"], F.array_append(a["found"], span(a, p))).otherwise(a["found"]).alias("found")), lambda a: a["found"])


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The card checksum: from the right, every second digit counts double, less nine above nine."""
    worth = lambda d, i: F.when(i % 2 == 1, F.substr(F.lit("0246813579"), d.cast("int") + 1, F.lit(1)).cast("int")).otherwise(d.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, said: Column) -> Column:
    n = F.length(_digits(said))
    return {
        "email": F.lit(True),
        "ip": ~F.exists(F.split(said, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])$")),
        "card": F.when(n.between(14, 19), passes_luhn(_digits(said))).otherwise(F.lit(False)),
        "phone": n.between(10, 15),
    }[kind]


def _plausible(kind: str, said: Column) -> Column:
    """The check of a wide candidate. A dot between blanks mostly ends a sentence, unless a common domain ending follows."""
    if kind == "email":
        return ~F.contains(said, F.lit(" . ")) | said.rlike(r" \. (?:com|org|net|edu|gov|info)$")
    return _valid(kind, said)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``certain`` spans and the wider ``candidates`` with their features."""
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.drop("certain", "candidates", "spans")
    out = out.withColumns({f"_{k}": _matches(body, k, p) for k, p in STRICT.items()} | {f"_wide_{k}": _matches(body, k, p) for k, p in WIDE.items()})
    certain = F.sort_array(F.concat(*[_checked(k) for k in KINDS]))

    def described(kind: str, s: Column) -> Column:
        char = lambda at: F.when(at < 1, F.lit("edge")).otherwise(F.regexp_replace(F.regexp_replace(F.regexp_replace(
            F.substr(body, at, F.lit(1)), r"^\s$", "blank"), r"^\p{L}$", "letter"), r"^[0-9]$", "digit"))
        return F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            F.length(_digits(s["said"])).alias("digits"), F.least(F.length(s["said"]), F.lit(40)).alias("length"),
            F.least(F.regexp_count(s["said"], F.lit("[^0-9A-Za-z]")), F.lit(9)).alias("separators"),
            F.substr(s["said"], F.lit(1), F.lit(1)).isin("+", "(").cast("int").alias("sign"),
            F.when(char(s["start"]).isin("blank", "edge"), 0).otherwise(1).alias("before"),
            F.when(char(s["end"] + 1).isin("blank", ""), 0).otherwise(1).alias("after"),
            _plausible(kind, s["said"]).cast("int").alias("check"))

    wide = F.concat(*[F.transform(f"_wide_{k}", partial(described, k)) for k in WIDE])
    return out.withColumns({"certain": certain, "candidates": wide}).drop(
        *(f"_{k}" for k in STRICT), *(f"_wide_{k}" for k in WIDE))


def _checked(kind: str) -> Column:
    return F.transform(F.filter(f"_{kind}", lambda s: _valid(kind, s["said"])), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


class BoostedTrees:
    """Gradient-boosted trees of two splits over small whole-number features.

    They are fitted on counts of good and bad examples per distinct feature
    vector, so the fit does not grow with the corpus, and applied as SQL.
    """

    def __init__(self, table: list[tuple[tuple[int, ...], int, int]], rounds: int = 30, rate: float = 0.4) -> None:
        self.trees: list[tuple] = []
        score = [0.0] * len(table)
        for _ in range(rounds if table else 0):
            p = [1 / (1 + math.exp(-s)) for s in score]
            rest = [(x, g - (g + b) * q, (g + b) * q * (1 - q)) for (x, g, b), q in zip(table, p)]
            tree = self._split(rest, 2)
            self.trees.append(tree)
            score = [s + rate * self._value(tree, x) for s, (x, _, _) in zip(score, table)]
        self.rate = rate
        kinds = {x[0] for x, _, _ in table}
        self.thresholds = {k: self._calibrated([(s, g, b) for s, (x, g, b) in zip(score, table) if x[0] == k]) for k in kinds}

    @staticmethod
    def _leaf(rows: list) -> float:
        return sum(r[1] for r in rows) / (sum(r[2] for r in rows) + 1.0)

    def _split(self, rows: list, depth: int) -> tuple:
        gain = lambda part: sum(r[1] for r in part) ** 2 / (sum(r[2] for r in part) + 1.0)
        best = (gain(rows) + 1e-9, None)
        for f in range(len(FEATURES)) if depth else ():
            for cut in sorted({r[0][f] for r in rows})[1:]:
                left, right = [r for r in rows if r[0][f] < cut], [r for r in rows if r[0][f] >= cut]
                best = max(best, (gain(left) + gain(right), (f, cut)), key=lambda b: b[0])
        if best[1] is None:
            return (self._leaf(rows),)
        f, cut = best[1]
        return (f, cut, self._split([r for r in rows if r[0][f] < cut], depth - 1), self._split([r for r in rows if r[0][f] >= cut], depth - 1))

    def _value(self, tree: tuple, x: tuple[int, ...]) -> float:
        while len(tree) > 1:
            tree = tree[2] if x[tree[0]] < tree[1] else tree[3]
        return tree[0]

    @staticmethod
    def _calibrated(scored: list[tuple[float, int, int]]) -> float:
        """The lowest score down to which at least ``PRECISION`` of the examples of every score are good."""
        threshold = math.inf
        for s, good, bad in sorted(scored, reverse=True):
            if good < PRECISION * (good + bad):
                break
            threshold = s
        return threshold

    def accepts(self, c: Column) -> Column:
        """Whether a candidate's score reaches the threshold of its kind."""
        def sql(tree: tuple) -> Column:
            return F.lit(float(tree[0])) if len(tree) == 1 else F.when(c[FEATURES[tree[0]]] < tree[1], sql(tree[2])).otherwise(sql(tree[3]))
        limits = [(k, t) for k, t in sorted(self.thresholds.items()) if not math.isinf(t)]
        if not limits:
            return F.lit(False)
        limit = F.element_at(F.create_map(*[F.lit(v) for k, t in limits for v in (k, t - 1e-9)]), c["kind"])
        return F.coalesce(sum((sql(t) for t in self.trees[1:]), sql(self.trees[0])) * self.rate >= limit, F.lit(False))


def fit(candidates: DataFrame) -> BoostedTrees:
    """Learn from all candidates; they are counted per distinct feature vector first."""
    each = candidates.select(F.explode("candidates").alias("c"))
    rows = each.groupBy(*[F.col(f"c.{f}").alias(f) for f in FEATURES]).agg(
        F.count_if(F.col("c.check") == 1).alias("n_good"), F.count_if(F.col("c.check") == 0).alias("n_bad")).collect()
    return BoostedTrees(sorted((tuple(r[:len(FEATURES)]), r["n_good"], r["n_bad"]) for r in rows))


def add_spans(candidates: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``spans``: the certain ones and accepted candidates that touch none of them."""
    free = lambda c: ~F.exists("certain", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    more = F.transform(F.filter("candidates", lambda c: free(c) & model.accepts(c)), lambda c: F.struct(
        c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return candidates.withColumn("spans", F.array_sort(F.array_union("certain", more)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets; other columns stay as they are."""
    found = find_candidates(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    spans = add_spans(found, fit(found))
    name = lambda s: F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS]), s["kind"] + 1)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("said"))
    clean = F.aggregate("spans", start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["said"]).otherwise(F.concat(
            a["said"], F.substr(F.col("text"), a["at"] + 1, s["start"] - a["at"]), name(s))).alias("said")),
        lambda a: F.concat(a["said"], F.substr(F.col("text"), a["at"] + 1)))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return spans.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
