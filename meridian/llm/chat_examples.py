"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context and only its reply is trainable.  Turns are rendered as
``### role: text</turn>`` and a newline; control strings inside roles and texts
are escaped reversibly.  Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    """Break up ``###`` and ``</turn>`` with backslashes; a backslash is doubled."""
    for plain, safe in (("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """A backslash stands for the character behind it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", target: str = "assistant") -> DataFrame:
    """One row per example: conv_id, example (from 0), formatted, loss_start, loss_length.

    The loss span counts code points of ``formatted`` and covers the reply's
    escaped text alone.  Turns behind the last reply make a closing example
    with an empty loss span, so no turn is lost.  A null role or text counts as
    empty; rows that share a turn number are all kept, ordered by role and
    text; a null conversation is one of its own.  A conversation's turns meet
    in one row, as its examples do by their nature.
    """
    blank = F.lit("")
    who, said = F.coalesce(F.col(role), blank), F.coalesce(F.col(text), blank)
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), who.alias("role"), said.alias("text")).alias("t"))
    head = F.concat(F.lit("### "), F.replace(escape(F.col("t.role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    rows = rows.select("conv_id", "t", head.alias("head"), escape(F.col("t.text")).alias("body"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("t", "head", "body"))).alias("turns"))
    last = F.size("turns")
    cuts = F.filter(F.sequence(F.lit(1), last), lambda i: (
        (F.element_at("turns", i)["t"]["role"] == target) | (i == last)))
    cut = talks.select("conv_id", "turns", F.posexplode(cuts).alias("example", "upto"))
    final = F.element_at("turns", F.col("upto"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("upto") - 1), lambda t: F.concat(
        t["head"], t["body"], F.lit(END))), "")
    parts = cut.select("conv_id", "example", F.concat(context, final["head"]).alias("before"),
                       final["body"].alias("body"), (final["t"]["role"] == target).alias("reply"))
    return parts.select(
        "conv_id", "example", F.concat("before", "body", F.lit(END)).alias("formatted"),
        F.length("before").cast("long").alias("loss_start"),
        F.when(F.col("reply"), F.length("body")).otherwise(0).cast("long").alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted example."""
    blocks = F.filter(F.split(formatted, END), lambda b: b != "")
    header = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    return F.transform(blocks, lambda b: F.struct(
        unescape(F.regexp_extract(b, header, 1)).alias("role"),
        unescape(F.regexp_extract(b, header, 2)).alias("text")))


def read_loss(formatted: Column, start: Column, length: Column) -> Column:
    """The unescaped text under an example's loss span."""
    return unescape(F.substring(formatted, (start + 1).cast("int"), length.cast("int")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: turns, trainable text and size of every conversation."""
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"), "formatted",
        read_loss(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("loss"))
    # The last example of a conversation holds all of its turns.
    whole = read.groupBy("conv_id").agg(
        read_turns(F.max_by("formatted", "example")).alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))),
                                 lambda x: x["loss"]), "").alias("loss"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
