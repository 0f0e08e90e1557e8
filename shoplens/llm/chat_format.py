"""Turn chat logs into training texts with a loss mask, in Spark expressions only.

Turns are sorted within their conversation; neighbours of one role become one
message. The template is::

    <|im_start|>role<|im_sep|>text<|im_next|>text<|im_end|>

with ``<|im_next|>`` between the texts of a merged message. Control strings inside
a role or text, those of other common templates included, get a backslash after
their first character; one that has backslashes there already gets one more, so
escaping can be undone exactly and no text can end its own turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

#: What follows the first character of a control string: <|...  <s>  </s>  <<SYS>>  <</SYS>>  [INST]  [/INST]
_TAILS = r"(\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, r"$1$2$3")


#: Pieces of a chat whose places are added up together: appending to an array copies it, so long ones are built of short ones.
BLOCK = 256


def _literal(marker: str) -> str:
    return rf"\Q{marker}\E"


def format_chats(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id``, ``text`` and ``loss_spans``.

    ``loss_spans`` are (start, length) in characters of ``text``, from 1, one for
    each text of ``learn_role``. Turns with equal numbers are ordered by role and
    text, a null number comes first, and repeated rows stay. Null roles and texts
    read as empty. Rows without a conversation id form one conversation. Other
    columns are ignored; an empty table gives an empty one.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(turn: Column, k: Column) -> Column:
        before = F.get("turns", k - 1)["role"]
        message = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))
        lead = F.when(k == 0, message).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), message))
        return F.struct(lead.alias("lead"), escape(turn["text"]).alias("text"), (turn["role"] == learn_role).alias("learn"))

    pieces = chats.select("id", F.transform("turns", piece).alias("pieces"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,length:int>>")

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["lead"])
        span = F.struct(start.alias("start"), F.length(piece["text"]).alias("length"))
        spans = F.when(piece["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + F.length(piece["text"])).alias("at"), spans.alias("spans"))

    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), "")
    block = lambda k: F.aggregate(F.slice("pieces", k * BLOCK + 1, F.lit(BLOCK)), F.struct(F.lit(1).alias("at"), none.alias("spans")), advance)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("pieces") - 1) / BLOCK).cast("int")), block)
    chats = pieces.select("id", F.concat(joined, F.lit(END)).alias("text"), blocks.alias("blocks"))

    def follow(state: Column, block: Column) -> Column:
        return F.struct((state["at"] + block["at"] - 1).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    starts = F.aggregate("blocks", F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), follow, lambda s: s["starts"])
    moved = lambda block, by: F.transform(block["spans"], lambda s: F.struct((s["start"] + by).alias("start"), s["length"].alias("length")))
    return chats.select("id", "text", F.flatten(F.zip_with("blocks", starts, moved)).alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    messages = F.filter(F.split(text, _literal(START)), lambda _, k: k > 0)

    def turns(message: Column) -> Column:
        parts = F.split(F.regexp_replace(message, _literal(END) + "$", ""), _literal(SEPARATOR))
        return F.transform(
            F.split(parts[1], _literal(NEXT)), lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(messages, turns))


def read_learned(text: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substring(text, s["start"], s["length"])))
