"""Chat formatting: conversations to training text with a loss mask, from a declarative template.

A template is data: how a turn opens and closes, which strings are control strings, which
roles are trained on and which role may follow which.  Control strings inside a turn's text
are escaped, so no text can open or close a turn, and the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A chat format: every turn is written as opening, role, line break, text, closing."""

    opening: str = "<s>"
    closing: str = "</s>"
    #: Further strings that mean something to the tokenizer or to other templates.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: tuple[str, ...] = ("assistant",)
    #: The roles that may come after a role, and first of all after "start".
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _marks(self, between: str = "") -> str:
        strings = (self.opening, self.closing, *self.reserved)
        return "|".join(f"{re.escape(c[0])}(?={between}{re.escape(c[1:])})" for c in strings)

    def escape(self, text: Column) -> Column:
        """Put a backslash after each backslash and after the first character of each control string."""
        return F.regexp_replace(text, rf"\\|{self._marks()}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return F.regexp_replace(text, rf"(\\|{self._marks(between=re.escape(chr(92)))})\\", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, segments, text, valid.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``segments`` is the
    formatted conversation in pieces, each with its text and whether it is trained on; ``text``
    is all of them joined.  ``valid`` says whether the roles follow one another as the template
    allows; conversations that don't are formatted all the same.

    Turns are ordered by turn, then role and text; repeated rows are repeated turns.  A null
    text or role counts as empty, a line break in a role becomes a space, and the rows with a
    null conv_id are one conversation.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                        .alias("row"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    machine = F.aggregate(
        "rows", F.struct(F.lit("start").alias("state"), F.lit(True).alias("valid")),
        lambda s, r: F.struct(r["role"].alias("state"),
                              (s["valid"] & F.array_contains(allowed, F.concat_ws("\n", s["state"], r["role"])))
                              .alias("valid")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("rows", lambda r: F.array(
        segment(F.concat(F.lit(template.opening), template.escape(r["role"]), F.lit("\n")), F.lit(False)),
        segment(template.escape(r["text"]), r["role"].isin(*template.trained)),
        segment(F.lit(template.closing), F.lit(False)))))
    return talks.select("conv_id", segments.alias("segments"), machine["valid"].alias("valid")).select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "valid")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Recover from formatted conversations: conv_id, turns (role and text each), trained (texts), text, valid."""
    turn = rf"(?s){re.escape(template.opening)}([^\n]*)\n(.*?){re.escape(template.closing)}"
    roles, texts = (F.regexp_extract_all("text", F.lit(turn), F.lit(k)) for k in (1, 2))
    return formatted.select(
        "conv_id", "text", "valid",
        F.zip_with(roles, texts, lambda r, t: F.struct(template.unescape(r).alias("role"),
                                                       template.unescape(t).alias("text"))).alias("turns"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])).alias("trained"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back, to compare it with the source.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break per turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars, and valid (whether
    the roles follow one another as they should).
    """
    formatted = format_conversations(turns)
    back = read_back(formatted)
    trained = F.array_join("trained", "")
    digests = back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )
    return digests
