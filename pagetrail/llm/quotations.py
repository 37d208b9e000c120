"""Convert mail and forum threads into chat dialogues by linking quotes to their sources.

A reply quotes its parent with ``>`` markers, one per nesting level. The quoted sentences are
normalised, hashed and joined to their source messages. The resulting reply tree is split into
dialogues in which every turn replies to the previous one, with quotes stripped.

All steps are DataFrame operations on message or sentence rows; none collects a whole thread.
Replies are linked and numbered on narrow rows, and the text is joined back once, at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetrail.functions.columns import evaluate_once
from pagetrail.plans.chains import fold_from_roots
from pagetrail.plans.folds import previous_non_null
from pagetrail.plans.joins import lookup_join, salted_lookup_join
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.scratch import materialize

MAX_TURNS = 64

_QUOTE_PREFIX = r"(?:[ \t]*+>)*+"
# A sender is a single handle, or a name made of capitalised words, particles and an email address.
_NAME_PART = r"""(?:[\p{Lu}"'(<\[]\S*+|[^\s@]*+@\S++|van|von|de|der|da|di|al|bin)"""
_SENDER = rf"(?:(?:{_NAME_PART} )++|\S++ )(?<!\b(?i:I|you|he|she|it|we|they|who) )"
_ATTRIBUTION_PREFIX = r"(?:On|At|In) [^\n]*[\d,>] "
# A line such as "On Monday, Kim wrote:" matches only if a more deeply nested quote follows it.
_ATTRIBUTION = (
    rf"(?md)^({_QUOTE_PREFIX})(?=[^\n]*:[ \t]*+\n\s*+\1[ \t]*+>)"
    rf"[ \t]*+(?:{_ATTRIBUTION_PREFIX})?{_SENDER}(?:wrote|writes):[ \t]*+\n"
)
# Consecutive lines with the same quote prefix.
_BLOCK = rf"(?md)^({_QUOTE_PREFIX})[^\n]*+(?:\n\1(?![ \t]*+>)[^\n]*+)*+"
_FENCED_CODE = r"[ \t]*+(?<fence>```|~~~)(?s:.*?)\n[ \t]*+\k<fence>"
# ">>>" is treated as a REPL prompt, unless an adjacent line is quoted at another level.
_REPL_PROMPTS = r"(?:[ \t]*+>>> (?![ \t]*+>)[^\n]*+\n?)++(?![ \t]*+>)"
# Group 1 is code, which counts as unquoted text. Group 3 is consecutive quoted lines.
_CODE_OR_QUOTE = (
    rf"(?md)^(?:({_FENCED_CODE}|{_REPL_PROMPTS})|((?:[ \t]*+>[^\n]*+\n?)++))"
)
# A sentence ends at terminal punctuation, a blank line, or an omission marker such as "[...]".
_SENTENCE_END = r"[.!?](?:\s|\z)|[。！？]|\n[ \t]*+\n|\[(?:\.\.\.|…|snip)\]"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]++"


def format_chats(messages: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Return ``conv_id, dialogue_id, part, turns, quote_links, messages`` for each dialogue.

    Replies are linked as in :func:`link_replies`, which documents the edge cases, and ordered by
    :func:`assign_dialogue_positions`. ``messages`` is the standard list of ``role, content``, and
    ``turns`` holds the source turn of each. Dialogues longer than ``max_turns`` are split into
    parts, numbered from 0. The input is scanned several times, so materialize it if it is
    expensive to compute.
    """
    keyed_messages = _with_message_key(messages)
    positions = materialize(assign_dialogue_positions(_find_parents(keyed_messages)))
    chat_message = struct("role", _strip_quotes().alias("content")).alias("said")
    turn = struct(
        "position", col("key.message.turn").alias("turn"), "is_quoted", chat_message
    )
    quote_links = size(array_remove("ordered.is_quoted", False)).cast("long")
    return (
        salted_lookup_join(positions, keyed_messages, ["key"], "dialogue_id")
        .groupBy(
            "key.conv_id",
            "dialogue_id",
            floor(col("position") / max_turns).alias("part"),
        )
        .agg(sort_array(collect_set(turn)).alias("ordered"))
        .select(
            "conv_id",
            "dialogue_id",
            "part",
            col("ordered.turn").alias("turns"),
            quote_links.alias("quote_links"),
            col("ordered.said").alias("messages"),
        )
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each ``conv_id, turn, role, text`` row to its parent message.

    Returns ``conv_id, message, role, text, parent, linked_by``. ``conv_id`` identifies a thread,
    and ``turn`` is the order in which its messages were sent. ``message`` and ``parent`` are
    structs that sort by ``turn``, then by a tie-breaking hash. Quotes and attribution lines are
    stripped from ``text``; fenced code and ``>>>`` prompts are preserved.

    Each quoted sentence is matched to the latest earlier message in the thread that contains it
    unquoted, ignoring case, punctuation and line wrapping. The parent is chosen by lowest quote
    level, then greatest quoted length, then recency, and ``linked_by`` is ``quote``. A message with
    no matched quote falls back to the previous message (``order``). The first has no parent.

    Rows are deduplicated. A null turn sorts first, rows with a null ``conv_id`` form one thread, a
    null role stays null and null text is treated as empty. Each text is processed in full by one
    task, regardless of length. Other columns are ignored, and empty input produces an empty result.
    """
    keyed_messages = _with_message_key(messages)
    linked_by = when(col("is_quoted"), "quote").when(isnotnull("parent"), "order")
    linked = keyed_messages.distinct().join(_find_parents(keyed_messages), "key")
    return linked.select(
        "key.*",
        "role",
        _strip_quotes().alias("text"),
        "parent",
        linked_by.alias("linked_by"),
    )


def extract_passages(messages: DataFrame) -> DataFrame:
    """Return ``conv_id, message, level, passage, letters`` for each sentence of each ``text``.

    ``level`` is the sentence's quote depth, and ``passage`` is a hash of its lower-cased
    alphanumeric characters.
    """

    def make_block(level: Column, content: Column) -> Column:
        return struct(level.alias("level"), content.alias("content"))

    def parse_quote_block(lines: Column) -> Column:
        level = regexp_count(regexp_extract(lines, f"^{_QUOTE_PREFIX}", 0), lit(">"))
        return make_block(level, regexp_replace(lines, f"(?md)^{_QUOTE_PREFIX}", ""))

    quotes = array_join(regexp_extract_all("text", lit(_CODE_OR_QUOTE), 3), "\n")
    unquoted_block = make_block(
        lit(0), regexp_replace("text", _CODE_OR_QUOTE, "$1\n\n")
    )
    quote_blocks = transform(
        regexp_extract_all(quotes, lit(_BLOCK), 0), parse_quote_block
    )
    normalized = lower(regexp_replace("sentence", _NON_ALPHANUMERIC, ""))
    return (
        messages.select(
            "conv_id", "message", inline(array_append(quote_blocks, unquoted_block))
        )
        .withColumn("sentence", explode(split("content", _SENTENCE_END)))
        .withColumn("normal", evaluate_once(normalized))
        .where("normal <> ''")
        .select(
            "conv_id",
            "message",
            "level",
            xxhash64("normal").alias("passage"),
            length("normal").alias("letters"),
        )
    )


def assign_dialogue_positions(replies: DataFrame) -> DataFrame:
    """Compute ``key, dialogue_id, position, is_quoted`` from ``key, parent, is_quoted`` rows.

    The first reply to a message continues its dialogue. Each later reply starts a new dialogue,
    which repeats the parent at position 0. Every reply therefore directly follows its parent
    exactly once, and the result has fewer than twice as many rows as there are messages.
    """
    parent_key = when(
        isnotnull("parent"), col("key").withField("message", col("parent"))
    )
    links = materialize(
        replies.select("key", parent_key.alias("answered"), "is_quoted")
    )
    first_replies = (
        links.dropna().groupBy("answered").agg(F.min("key").alias("first_answer"))
    )
    is_first_reply = col("key") == col("first_answer")
    offset = isnotnull("answered").cast("long").alias("position")
    initial_value = struct(xxhash64("key").alias("dialogue_id"), offset, "is_quoted")
    chains = materialize(
        salted_lookup_join(links, first_replies, ["answered"], "key", "left").select(
            col("key").alias("node"),
            when(is_first_reply, col("answered")).alias("parent"),
            when(~is_first_reply, col("answered")).alias("context"),
            initial_value.alias("value"),
        )
    )

    def accumulate_position(ancestor: Column, descendant: Column) -> Column:
        shifted = descendant.withField(
            "position", ancestor["position"] + descendant["position"]
        )
        return shifted.withField("dialogue_id", ancestor["dialogue_id"])

    positions = fold_from_roots(chains, accumulate_position).select(
        col("node").alias("key"), "value.*"
    )
    context_rows = chains.select(
        "context", "value.dialogue_id", lit(0), lit(False)
    ).dropna()
    return positions.union(context_rows)


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Return ``key, role, text`` for every row."""
    columns = [
        "conv_id",
        "turn",
        col("role").cast("string"),
        col("text").cast("string"),
    ]
    content_hash = xxhash64(isnull("role"), "role", "text").alias("content")
    with_ids = ensure_parallelism(messages.select(*columns)).withColumn(
        "message", struct("turn", content_hash)
    )
    return with_ids.select(_message_key("message").alias("key"), "role", "text")


def _strip_attributions() -> Column:
    return regexp_replace(_normalize_newlines(), _ATTRIBUTION, "")


def _normalize_newlines() -> Column:
    text = replace(coalesce("text", lit("")), lit("\r\n"), lit("\n"))
    return replace(text, lit("\r"), lit("\n"))


def _has_quote_marker() -> Column:
    return col("text").contains(">")


def _strip_quotes() -> Column:
    """Remove quotes from the text and collapse the blank lines left behind."""
    unquoted = regexp_replace(_strip_attributions(), _CODE_OR_QUOTE, "$1")
    collapsed = when(_has_quote_marker(), regexp_replace(unquoted, r"\n{3,}+", "\n\n"))
    return btrim(coalesce(collapsed, _normalize_newlines()), lit(" \t\n"))


def _find_parents(keyed_messages: DataFrame) -> DataFrame:
    """Return ``key, parent, is_quoted`` for each distinct message."""
    keys = materialize(
        keyed_messages.select("key", _has_quote_marker().alias("may_quote")).distinct()
    )
    timeline = Timeline.of(keys.select("key.*"), ["conv_id"], ["message"])
    predecessors = timeline.scan(before=previous_non_null("message")).rows.select(
        _message_key("message"), "before"
    )
    # Sentences are only needed for threads that contain a quote marker.
    quoting_threads = materialize(
        keys.where("may_quote").select(struct("key.conv_id")).toDF("thread")
    )
    candidate_messages = lookup_join(
        keyed_messages.withColumn("thread", struct("key.conv_id")),
        quoting_threads,
        ["thread"],
        "left_semi",
    )
    sentences = extract_passages(
        candidate_messages.select("key.*", _strip_attributions().alias("text"))
    )
    quoted_parents = _find_quoted_parents(materialize(sentences))
    linked = predecessors.toDF("key", "before").join(quoted_parents, "key", "left")
    parent = coalesce("quoted", "before").alias("parent")
    return linked.select("key", parent, isnotnull("quoted").alias("is_quoted"))


def _message_key(message_col: str) -> Column:
    """Build a null-safe join key for a message: nulls compare equal inside a struct."""
    return struct("conv_id", col(message_col).alias("message"))


def _find_quoted_parents(sentences: DataFrame) -> DataFrame:
    """Return ``key, quoted``, where ``quoted`` is the parent of each quoting message.

    Quotes are matched to their sources with an as-of join on the hash, so a sentence with many
    sources and many quotes produces one row per quote rather than one per pair.
    """
    # A message's quotes sort before its own sentences, so it cannot quote itself.
    occurrences = sentences.withColumn("is_own", col("level") == 0)
    matched_quotes = (
        Timeline.of(occurrences, ["conv_id", "passage"], ["message", "is_own"])
        .scan(writer=previous_non_null(when(col("is_own"), col("message"))))
        .rows.where("NOT is_own AND writer IS NOT NULL")
    )
    rank_key = struct((-col("level")).alias("shallowness"), "letters", "writer")
    return (
        matched_quotes.groupBy(_message_key("message").alias("key"), "writer", "level")
        .agg(F.sum("letters").alias("letters"))
        .groupBy("key")
        .agg(F.max(rank_key)["writer"].alias("quoted"))
    )
