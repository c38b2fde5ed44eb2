r"""Chat formatting: conversations, given as one row per turn, become one training text each.

A block holds the texts of neighbouring turns of one role::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Control strings inside a text are kept apart from the template's own by a
tilde (``</s>`` becomes ``</~s>``, and ``</~s>`` becomes ``</~~s>``), which
``read_back`` takes out again, so formatting loses nothing.

Turns are ordered by turn number, then role and text, nulls first, so ties and
repeated rows have one defined order and each row stays a turn. A null text or
role is empty. A null ``conv_id`` is a conversation of its own. An empty table
gives an empty result, and other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Opening characters, tildes, then the rest of a control string of common chat templates.
_CONTROL = r"(</?|\[/?|<<?/?)(~{%s})(\|im_start\|>|\|im_sep\|>|\|im_end\|>|s>|INST\]|SYS>>)"


def escape(text: Column) -> Column:
    """Put one more tilde into every control string."""
    return F.regexp_replace(text, _CONTROL % "0,", "$1~$2$3")


def unescape(text: Column) -> Column:
    """Take one tilde out of every escaped control string."""
    return F.regexp_replace(text, r"(</?|\[/?|<<?/?)~(~*)" + _CONTROL.rsplit("})", 1)[1], "$1$2$3")


def _escape_role(role: Column) -> Column:
    """A role on one line: ``~0`` is a tilde and ``~1`` a line end."""
    return F.replace(F.replace(escape(role), F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~")))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start and length, in characters of ``formatted``, of
    every text of ``trained_role``; only these are trained on.
    """
    rows = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    t = F.col("turns")

    def piece(x: Column, i: Column) -> Column:
        goes_on = x["role"].eqNullSafe(F.get(t, i - 1)["role"])
        head = F.when(goes_on, F.lit(BETWEEN)).otherwise(F.concat(
            F.when(i > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(START),
            _escape_role(x["role"]), F.lit("\n")))
        return F.struct(head.alias("head"), escape(x["text"]).alias("body"),
                        (x["role"] == trained_role).alias("trained"))

    pieces = chats.select("conv_id", F.transform(t, piece).alias("pieces"))
    none = F.array().cast("array<struct<start:long,length:long>>")
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(p["trained"], F.array_append(a["spans"], F.struct(
                (a["at"] + F.length(p["head"])).alias("start"),
                F.length(p["body"]).cast("long").alias("length")))).otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    text = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), ""),
                    F.lit(END + "\n"))
    return pieces.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """Recover ``turns`` (role and text, in order) and the trained texts from formatted chats.

    ``loss_texts`` are cut out of ``formatted`` by ``loss_spans`` and unescaped.
    """
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), F.lit(2), F.size(F.split("formatted", r"<\|im_start\|>")))
    close = len(END) + 1

    def turns_of(block: Column) -> Column:
        role = _unescape_role(F.substring_index(block, "\n", 1))
        body = F.substr(block, F.locate("\n", block) + 1)
        body = F.left(body, F.length(body) - close)
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    cut = F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.withColumns({"turns": F.flatten(F.transform(blocks, turns_of)), "loss_texts": cut})
