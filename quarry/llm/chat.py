r"""Chat formatting that can be read back exactly.

A conversation becomes one text of marked turns::

    ### user:
    How do I end a turn?
    </turn>

A parser splits such a text at its marks and gives the turns back.  A turn whose
own text would be read differently, because it holds a mark or an escaped mark,
gets one more backslash before each mark in it, and is read again; the parser
takes one backslash away.  Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"
_MARK = f"(?:{HEAD}|{END})"
# Possessive runs that start only where no backslash stands before keep long runs linear.
_ANY_MARK = rf"(?<!\\)(\\*+)({_MARK})"
_ESCAPED_MARK = rf"(?<!\\)\\(\\*+)({_MARK})"
_BARE_MARK = rf"(?<!\\){_MARK}"
_TURN_END = f"\n{END}\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ANY_MARK, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "$1$2")


def read_back(text: Column) -> Column:
    """What the parser makes of a turn's text: all up to the first bare mark, unescaped."""
    return unescape(F.split(text, _BARE_MARK, 2)[0])


def _role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _read_role(role: Column) -> Column:
    # A backslash before n is a line break only if it isn't itself escaped.
    lines = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*+)\\n", "$1\n")
    return F.replace(lines, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans``, ``n_turns`` and ``identical``.

    ``loss_spans`` are the places (start and length in code points) of the texts
    of ``learn_role`` in ``formatted``, which a model is trained to write.
    ``identical`` says that parsing gives back every role and text.

    Turns are ordered by ``turn_col``, nulls first, then by role and text.
    Repeated rows are turns of their own.  A null role or text counts as empty,
    and rows with a null id form one conversation.  Other columns are left out.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("content", F.when(read_back(F.col("text")) == F.col("text"), F.col("text"))
                           .otherwise(escape(F.col("text"))))
    head = F.concat(F.lit(HEAD), _role(F.col("role")), F.lit(":\n"))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    whole = F.char_length(head) + F.char_length("content") + F.lit(len(_TURN_END))
    rows = (rows.withColumn("place", F.row_number().over(order))
            .withColumn("start", F.sum(whole.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                        - F.char_length("content") - F.lit(len(_TURN_END))))
    grouped = rows.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(
            "place", F.concat(head, "content", F.lit(_TURN_END)).alias("whole"),
            F.when(F.col("role") == learn_role, F.struct("start", F.char_length("content").cast("long").alias("length"))).alias("loss"),
            F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("digest")))).alias("t"))
    done = grouped.select(
        F.col("id"), F.array_join("t.whole", "").alias("formatted"),
        F.filter("t.loss", lambda x: x.isNotNull()).alias("loss_spans"),
        F.size("t").cast("long").alias("n_turns"), F.col("t.digest").alias("digests"))
    again = F.transform(parse_turns(F.col("formatted")), lambda t: F.sha2(F.concat_ws("\n", t["role"], t["text"]), 256))
    return done.select(F.col("id").alias(id_col), "formatted", "loss_spans", "n_turns", (again == F.col("digests")).alias("identical"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    parts = F.split(formatted, _TURN_END)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)  # nothing follows the last end mark

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.char_length(role) + 2)
        return F.struct(_read_role(F.substr(role, F.lit(len(HEAD) + 1), F.char_length(role) - len(HEAD) - 1)).alias("role"),
                        read_back(text).alias("text"))

    return F.transform(parts, turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that a model is trained to write, unescaped, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests read back from the formatted conversations.

    ``turns_sha256`` covers role, line feed, text, line feed of every parsed turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss spans.
    """
    done = format_conversations(turns)
    lines = F.array_join(F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    done = done.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return done.select("conv_id", "n_turns", F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "identical")


CONVERSATION_DIGESTS_SQL = r"""
WITH t AS (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
  sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)) AS turns_sha256,
  coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
  sha256(coalesce(string_agg(text, '' ORDER BY turn NULLS FIRST, role, text) FILTER (role = 'assistant'), '')) AS loss_sha256
FROM t GROUP BY conv_id
"""
