"""Chat training texts: one string per conversation, with the parts to learn marked.

A message reads ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a
line feed.  Neighbouring turns of one role become one message whose texts are
parted by ``<|im_sep|>``, so the turns can be read back.  Inside roles and texts
every ``<|`` is written ``<||``: no text can then imitate a marker, and the
original returns by the reverse replacement.

Turns are ordered by turn number (null first), then role and text, so repeated
turn numbers give the same string on every run.  A null role or text counts as
empty.  All turns without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _role_line(role: Column) -> Column:
    """A role on one line: a line feed or backslash inside it is written as an escape."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_back(line: Column) -> Column:
    parts = F.split(unescape(line), r"\\\\")
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text); other columns are ignored.

    ``formatted`` is the training text.  ``segments`` is the same text in pieces, each with
    ``learn`` true where the loss applies: exactly the texts of the assistant.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role_at = lambda at: F.get("turns", at)["role"]
    # a message begins where the role changes and runs to the next beginning
    begun = ordered.withColumn(
        "begins",
        F.filter(
            F.sequence(F.lit(0), F.size("turns") - 1),
            lambda at: (at == 0) | (role_at(at) != role_at(at - 1)),
        ),
    )
    merged = begun.select(
        "conv_id",
        F.transform(
            "begins",
            lambda at, k: F.struct(
                role_at(at).alias("role"),
                F.transform(
                    F.slice("turns", at + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - at),
                    lambda t: escape(t["text"]),
                ).alias("texts"),
            ),
        ).alias("messages"),
    )
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    never = F.lit(False)
    segments = F.flatten(
        F.transform(
            "messages",
            lambda m: F.concat(
                F.array(piece(F.concat(F.lit(START), _role_line(m["role"]), F.lit("\n")), never)),
                F.flatten(
                    F.transform(
                        m["texts"],
                        lambda text, k: F.array(
                            piece(F.when(k > 0, F.lit(SEPARATOR)).otherwise(F.lit("")), never),
                            piece(text, m["role"] == LEARNED_ROLE),
                        ),
                    )
                ),
                F.array(piece(F.lit(END + "\n"), never)),
            ),
        )
    )
    pieces = merged.select("conv_id", segments.alias("segments"))
    return pieces.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")
    return F.flatten(
        F.transform(
            messages,
            lambda m: F.transform(
                F.split(F.substr(m, F.instr(m, "\n") + 1), r"<\|im_sep\|>"),
                lambda text: F.struct(
                    _role_back(F.substr(F.split(m, "\n", 2)[0], F.lit(len(START) + 1))).alias("role"),
                    unescape(text).alias("text"),
                ),
            ),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says when it is read back."""
    chats = format_conversations(turns)
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"]))
    back = chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned")
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
