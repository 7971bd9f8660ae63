"""Session roll-ups over the capture log and the message log.

The capture log holds one row per captured requirement item
``(session_id, seq, captured_at, section, fields)``; the message log one row
per message. A session's state is a fold over its rows in ``seq`` (or
message) order, expressed as grouped aggregates:

* "last wins" sections are ``max_by(..., seq)`` — partial on the map side;
* "append" sections are ordered lists (``array_sort(collect_list(struct(seq, ...)))``),
  whose size is the session's own item count;
* running totals and "as of this capture" checks use the two-level scans of
  :mod:`lakelens.functions.scan`, so one huge session is split over many
  tasks.

Exact repeated rows are one capture (one message): captures are
de-duplicated by ``(session_id, seq)``, messages by the whole row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.rows import distinct_rows, row_digest
from lakelens.functions.scan import BUCKET_WIDTH, asof_last, running_count

REQUIRED_SECTIONS = [
    "business_opportunity", "data_sources", "data_targets", "nfrs",
    "consumption_patterns", "reusability_requirements", "business_rules",
]
SINGLE_SECTIONS = ["business_opportunity", "nfrs", "reusability_requirements"]
LIST_SECTIONS = {
    "data_sources": "source_name",
    "data_targets": "target_name",
    "consumption_patterns": "consumer_name",
    "business_rules": "rule_name",
}
COUNTED_SECTIONS = [
    "data_sources", "data_targets", "consumption_patterns", "business_rules",
    "conversation_context", "cross_validations",
]

VOLUME_ADVICE = "Consider volume processing capacity alignment between sources and targets"
LATENCY_ADVICE = "Ensure performance NFRs align with consumer latency expectations"


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per capture: copies share ``seq`` and are dropped."""
    return captures.dropDuplicates(["session_id", "seq"])


def field_or(fields: Column, key: str, missing: Column) -> Column:
    """``fields[key]``; ``missing`` when the key is absent (a null value stays null)."""
    return F.when(F.map_contains_key(fields, F.lit(key)), fields[key]).otherwise(missing)


def _in(section: str) -> Column:
    return F.col("section") == F.lit(section)


def latest_sections(captures: DataFrame) -> DataFrame:
    """Per session and single-valued section: seq, captured_at and fields of the latest capture."""
    latest = captures.where(F.col("section").isin(SINGLE_SECTIONS)).groupBy("session_id", "section").agg(
        F.max_by(F.struct("seq", "captured_at", "fields"), F.col("seq")).alias("l")
    )
    return latest.select("session_id", "section", "l.seq", "l.captured_at", "l.fields")


def _ordered(value: Column, when: Column) -> Column:
    """Aggregate: the values of matching rows as a list in seq order."""
    items = F.array_sort(F.collect_list(F.when(when, F.struct(F.col("seq").alias("s"), value.alias("v")))))
    return F.transform(items, lambda x: x["v"])


def section_lists(captures: DataFrame) -> DataFrame:
    """Per session and list section: item count, the fields maps in seq order, their names."""
    caps = distinct_captures(captures).where(F.col("section").isin(list(LIST_SECTIONS)))
    name_key = F.element_at(F.create_map(*[F.lit(x) for kv in LIST_SECTIONS.items() for x in kv]), F.col("section"))
    name = F.when(F.map_contains_key("fields", name_key), F.element_at("fields", name_key)).otherwise(F.lit("Unnamed"))
    # maps cannot be sorted: items are sorted as (seq, name, entries) and each map is rebuilt in place
    agg = caps.groupBy("session_id", "section").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.array_sort(
            F.collect_list(F.struct(F.col("seq").alias("s"), name.alias("n"), F.map_entries("fields").alias("f")))
        ).alias("_items"),
    )
    return agg.select(
        "session_id",
        "section",
        "item_count",
        F.transform("_items", lambda x: F.map_from_entries(x["f"])).alias("items"),
        F.transform("_items", lambda x: x["n"]).alias("names"),
    )


def running_totals(captures: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Per capture of a counted section: number of captures of that session and section so far.

    ``width`` is the seq range each window task covers (see :mod:`lakelens.functions.scan`).
    """
    caps = distinct_captures(captures).where(F.col("section").isin(COUNTED_SECTIONS))
    return running_count(
        caps.select("session_id", "seq", "section"), ["session_id", "section"], "seq", "running_total", width
    ).select("session_id", "seq", "section", "running_total")


def completion_flags(captures: DataFrame) -> DataFrame:
    """Per session: one flag per required section, true if captured at least once."""
    return captures.groupBy("session_id").agg(
        *[F.bool_or(_in(s)).alias(s) for s in REQUIRED_SECTIONS]
    )


def completion_from_flags(flags: DataFrame) -> DataFrame:
    """Completion percentage, completed and remaining sections (required order) from the flags."""
    names = F.array(*[F.lit(s) for s in REQUIRED_SECTIONS])
    flag_map = F.map_from_arrays(names, F.array(*[F.col(s) for s in REQUIRED_SECTIONS]))
    completed = F.filter(names, lambda s: F.element_at(flag_map, s))
    remaining = F.filter(names, lambda s: ~F.element_at(flag_map, s))
    return flags.select(
        "session_id",
        (F.size(completed) * F.lit(100.0) / F.lit(len(REQUIRED_SECTIONS))).alias("completion_percentage"),
        completed.alias("completed_sections"),
        remaining.alias("remaining_sections"),
    )


def completion(captures: DataFrame) -> DataFrame:
    return completion_from_flags(completion_flags(captures))


def item_counts(captures: DataFrame) -> DataFrame:
    """Per session: captures of each list section."""
    return distinct_captures(captures).groupBy("session_id").agg(
        *[F.count_if(_in(s)).cast("long").alias(s) for s in LIST_SECTIONS]
    )


def _sorted_distinct(value: Column, when: Column) -> Column:
    return F.array_sort(F.collect_set(F.when(when, value)))


def _latest_fields(section: str) -> Column:
    return F.max_by(F.when(_in(section), F.col("fields")), F.when(_in(section), F.col("seq")))


def _non_empty(fields: Column, key: str) -> Column:
    v = fields[key]
    return F.when(fields.isNotNull(), F.coalesce(v.isNotNull() & (v != ""), F.lit(False)))


def context_summary(captures: DataFrame) -> DataFrame:
    """Per session: project line, names and types per section, and NFR coverage flags."""
    caps = distinct_captures(captures)

    def names(section: str) -> Column:
        key = LIST_SECTIONS[section]
        return _ordered(field_or(F.col("fields"), key, F.lit("Unnamed")), _in(section))

    def types(section: str, key: str) -> Column:
        return _sorted_distinct(field_or(F.col("fields"), key, F.lit("Unknown")), _in(section))

    agg = caps.groupBy("session_id").agg(
        _latest_fields("business_opportunity").alias("_bo"),
        F.bool_or(_in("business_opportunity")).alias("_has_bo"),
        _latest_fields("nfrs").alias("_nfrs"),
        names("data_sources").alias("source_names"),
        types("data_sources", "source_type").alias("source_types"),
        names("data_targets").alias("target_names"),
        types("data_targets", "target_type").alias("target_types"),
        names("consumption_patterns").alias("consumer_names"),
        types("consumption_patterns", "access_type").alias("access_types"),
        names("business_rules").alias("rule_names"),
        types("business_rules", "rule_type").alias("rule_types"),
        types("business_rules", "priority").alias("priorities"),
    )
    description = F.coalesce(F.col("_bo")["description"], F.lit("N/A"))
    return agg.select(
        "session_id",
        F.when(F.col("_has_bo"), F.concat(F.lit("Project: "), F.substring(description, 1, 100), F.lit("..."))).alias(
            "project_summary"
        ),
        "source_names", "source_types", "target_names", "target_types", "consumer_names", "access_types",
        "rule_names", "rule_types", "priorities",
        _non_empty(F.col("_nfrs"), "performance_requirements").alias("has_performance"),
        _non_empty(F.col("_nfrs"), "security_requirements").alias("has_security"),
        _non_empty(F.col("_nfrs"), "compliance_requirements").alias("has_compliance"),
    )


def context_notes(captures: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Conversation notes with the running number of notes of the session."""
    notes = distinct_captures(captures).where(_in("conversation_context"))
    counted = running_count(notes, ["session_id"], "seq", "total_notes", width)
    return counted.select(
        "session_id", "seq",
        F.col("fields")["message"].alias("message"),
        F.col("fields")["context_type"].alias("context_type"),
        "total_notes",
    )


def cross_checks(captures: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Each cross-section validation, judged on what the session held before it.

    "Held before" is answered per session by the first seq of each section
    (a scalar aggregate) and, for the latest NFR text, by an as-of scan.
    """
    caps = distinct_captures(captures)
    checks = caps.where(_in("cross_validations")).select(
        "session_id", "seq", F.col("fields")["validation_type"].alias("validation_type")
    )
    checks = running_count(checks, ["session_id"], "seq", "total_validations", width)
    firsts = caps.groupBy("session_id").agg(
        *[
            F.min(F.when(_in(s), F.col("seq"))).alias(f"_first_{s}")
            for s in ("data_sources", "data_targets", "consumption_patterns")
        ]
    )
    nfr_rows = caps.where(_in("nfrs")).select(
        "session_id", "seq",
        F.coalesce(
            F.col("fields")["performance_requirements"].isNotNull()
            & (F.col("fields")["performance_requirements"] != ""),
            F.lit(False),
        ).alias("_perf"),
        F.lit(False).alias("_is_check"),
    )
    check_rows = checks.select("session_id", "seq", F.lit(None).cast("boolean").alias("_perf"), F.lit(True).alias("_is_check"))
    asof = (
        asof_last(nfr_rows.unionByName(check_rows), ["session_id"], "seq", "_perf", "_perf_before", width)
        .where("_is_check")
        .select("session_id", "seq", "_perf_before")
    )
    joined = checks.join(firsts, "session_id", "left").join(asof, ["session_id", "seq"], "left")

    def before(section: str) -> Column:
        return F.coalesce(F.col(f"_first_{section}") < F.col("seq"), F.lit(False))

    advice = (
        F.when(
            (F.col("validation_type") == "volume_consistency") & before("data_sources") & before("data_targets"),
            F.lit(VOLUME_ADVICE),
        ).when(
            (F.col("validation_type") == "latency_alignment")
            & before("consumption_patterns")
            & F.coalesce(F.col("_perf_before"), F.lit(False)),
            F.lit(LATENCY_ADVICE),
        )
    )
    return joined.select("session_id", "seq", "validation_type", "total_validations", advice.alias("recommendation"))


def requirements_document(captures: DataFrame) -> DataFrame:
    """Per session: latest single-valued sections, ordered list sections, completion percentage."""
    caps = distinct_captures(captures)
    agg = caps.groupBy("session_id").agg(
        *[_latest_fields(s).alias(s) for s in SINGLE_SECTIONS],
        *[
            F.collect_list(F.when(_in(s), F.struct(F.col("seq").alias("s"), F.map_entries("fields").alias("f")))).alias(f"_{s}")
            for s in LIST_SECTIONS
        ],
        *[F.bool_or(_in(s)).alias(f"_flag_{s}") for s in REQUIRED_SECTIONS],
    )

    def ordered_maps(s: str) -> Column:
        return F.transform(F.array_sort(f"_{s}"), lambda x: F.map_from_entries(x["f"]))

    done = sum(F.col(f"_flag_{s}").cast("int") for s in REQUIRED_SECTIONS)
    return agg.select(
        "session_id",
        "business_opportunity",
        ordered_maps("data_sources").alias("data_sources"),
        ordered_maps("data_targets").alias("data_targets"),
        "nfrs",
        ordered_maps("consumption_patterns").alias("consumption_patterns"),
        "reusability_requirements",
        ordered_maps("business_rules").alias("business_rules"),
        (done * F.lit(100.0) / F.lit(len(REQUIRED_SECTIONS))).alias("completion_percentage"),
    )


# ---------------------------------------------------------------------------
# Message log

STATUS_TYPES = ["user_input", "agent_response", "system_message"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    return distinct_rows(messages)


def message_history(messages: DataFrame) -> DataFrame:
    """Per session: message count and the messages ordered by sent_at, message_id, content.

    Each message goes to its session once; exact copies are dropped there.
    """
    first = ["sent_at", "message_id", "content", "message_type"]
    # maps can't be compared: they are taken as entries sorted by key
    entries = F.when(F.col("metadata").isNotNull(), F.array_sort(F.map_entries("metadata"))).alias("m")
    rest = [c for c in messages.columns if c not in (*first, "metadata", "session_id")]
    history = F.transform(
        "_h",
        lambda x: F.struct(
            x["sent_at"].alias("sent_at"), x["message_type"].alias("message_type"), x["content"].alias("content"),
            F.when(x["m"].isNotNull(), F.map_from_entries(x["m"])).alias("metadata"),
        ),
    )
    sets = messages.groupBy("session_id").agg(F.array_sort(F.collect_set(F.struct(*first, entries, *rest))).alias("_h"))
    return sets.select("session_id", F.size("_h").cast("long").alias("message_count"), history.alias("history"))


def _status_of(message_type: Column, has_error: Column) -> Column:
    return (
        F.when(message_type == "user_input", F.lit("processing"))
        .when(message_type == "agent_response", F.lit("waiting_for_input"))
        .when((message_type == "system_message") & has_error, F.lit("error"))
        .when(message_type == "system_message", F.lit("processing"))
    )


def message_state(messages: DataFrame, rows_are_distinct: bool = False) -> DataFrame:
    """Per session: status, number of distinct messages, last input time.

    Exact copies cannot change the last status-moving message (a ``max_by``
    over its order key) nor the last input time, so those are aggregated over
    all rows with map-side combining. Only the message count needs distinct
    rows: it counts distinct (session, 32-byte row digest) pairs, so the
    shuffle carries digests, not message texts.
    """
    has_error = F.coalesce(F.map_contains_key("metadata", F.lit("error_type")), F.lit(False))
    moving = F.col("message_type").isin(STATUS_TYPES)
    is_input = (F.col("message_type") == "user_input") | ((F.col("message_type") == "system_message") & ~has_error)
    key = F.struct("sent_at", "message_id", "content", "message_type", has_error.alias("e"))
    state = [
        F.max_by(F.when(moving, F.struct(F.col("message_type").alias("t"), has_error.alias("e"))), F.when(moving, key)).alias(
            "_last"
        ),
        F.max(F.when(is_input, F.col("sent_at"))).alias("last_input_at"),
    ]
    if rows_are_distinct:
        agg = messages.groupBy("session_id").agg(F.count(F.lit(1)).alias("message_count"), *state)
    else:
        counts = (
            messages.select("session_id", row_digest(messages).alias("_row"))
            .dropDuplicates()
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("message_count"))
        )
        agg = messages.groupBy("session_id").agg(*state).join(counts, "session_id")
    return agg.select(
        "session_id",
        F.coalesce(_status_of(F.col("_last.t"), F.col("_last.e")), F.lit("idle")).alias("status"),
        "message_count",
        "last_input_at",
    )


def session_status(sessions: DataFrame, messages: DataFrame, captures: DataFrame | None = None) -> DataFrame:
    """Status, message count, last activity (and completion) of every session in either log."""
    state = message_state(messages)
    starts = sessions.groupBy("session_id").agg(F.max("created_at").alias("created_at"))
    ids = sessions.select("session_id").unionByName(state.select("session_id")).distinct()
    out = ids.join(starts, "session_id", "left").join(state, "session_id", "left").select(
        "session_id",
        F.coalesce("status", F.lit("idle")).alias("status"),
        F.coalesce("message_count", F.lit(0)).cast("long").alias("message_count"),
        F.greatest("created_at", "last_input_at").alias("last_activity"),
    )
    if captures is None:
        return out
    pct = completion(captures).select("session_id", "completion_percentage")
    return out.join(pct, "session_id", "left").select(
        "session_id", "status", "message_count", "last_activity",
        F.coalesce("completion_percentage", F.lit(0.0)).alias("completion_percentage"),
    )


def session_export(sessions: DataFrame, messages: DataFrame, captures: DataFrame) -> DataFrame:
    """Per session: user, creation time, status, completion and message count."""
    status = session_status(sessions, messages, captures)
    meta = sessions.groupBy("session_id").agg(
        F.first("user_id", ignorenulls=True).alias("user_id"), F.max("created_at").alias("created_at")
    )
    return status.join(meta, "session_id", "left").select(
        "session_id", "user_id", "created_at", "status", "completion_percentage", "message_count"
    )


SLOW_RESPONSE_SECONDS = 5.0


def response_latency(messages: DataFrame, slow_seconds: float = SLOW_RESPONSE_SECONDS) -> DataFrame:
    """Per agent: agent responses, how many carry a processing time, its mean and maximum, and slow ones.

    The processing time is read from ``metadata['processing_time']`` (seconds,
    with or without an ``s`` suffix); unreadable values are left out. Exact
    copies are one response: only (agent, row digest, seconds) is
    de-duplicated, so message texts never cross the network.
    """
    responses = messages.where(F.col("message_type") == "agent_response")
    text = F.regexp_extract(F.col("metadata")["processing_time"], r"^\s*([0-9]+(?:\.[0-9]+)?)\s*s?\s*$", 1)
    rows = responses.select(
        "agent_id", row_digest(responses).alias("_row"), F.nullif(text, F.lit("")).cast("double").alias("seconds")
    ).dropDuplicates(["agent_id", "_row"])
    return rows.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("seconds").alias("timed_responses"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.count_if(F.col("seconds") > slow_seconds).alias("slow_responses"),
    )


def late_responses(messages: DataFrame, width: int = 86_400_000_000) -> DataFrame:
    """Sessions with agent responses that took longer after their input than the recorded processing time.

    A response answers the latest input before it, unless another answer came
    in between. Inputs and answers are reduced to one row per session and
    moment, and looked up in ranges of ``width`` microseconds, so that a very
    long session is split over many tasks. Exact copies are one message; rows
    without a session or a time are left out.
    """
    failed = F.coalesce(F.map_contains_key("metadata", F.lit("error_type")), F.lit(False))
    kind, system = F.col("message_type"), F.col("message_type") == "system_message"
    allowed = F.regexp_extract(F.col("metadata")["processing_time"], r"\A([0-9]+(?:\.[0-9]+)?)s\z", 1)
    rows = messages.where(F.col("session_id").isNotNull() & F.col("sent_at").isNotNull()).withColumn("at", F.unix_micros("sent_at"))
    moments = rows.groupBy("session_id", "at").agg(
        F.max(F.when((kind == "user_input") | (system & ~failed), F.col("at"))).alias("input"),
        F.max(F.when((kind == "agent_response") | (system & failed), F.col("at"))).alias("answer"),
    )
    known = asof_last(moments, ["session_id"], "at", "input", "last_input", width)
    known = asof_last(known, ["session_id"], "at", "answer", "last_answer", width)
    answered = known.where("answer IS NOT NULL AND last_input IS NOT NULL AND (last_answer IS NULL OR last_answer <= last_input)")
    timed = rows.where(kind == "agent_response").select(
        "session_id", "at", row_digest(messages).alias("_row"), F.nullif(allowed, F.lit("")).cast("decimal(38,9)").alias("allowed")
    ).where("allowed IS NOT NULL").dropDuplicates(["session_id", "at", "_row"])
    over = (F.col("at") - F.col("last_input")).cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)") - F.col("allowed")
    return (
        timed.join(answered.select("session_id", "at", "last_input"), ["session_id", "at"]).withColumn("over", over)
        .groupBy("session_id").agg(
            F.count(F.lit(1)).alias("measured_responses"), F.count_if(F.col("over") > 0).alias("breached_responses"),
            F.max("over").cast("double").alias("max_overrun_seconds"),
        ).where("breached_responses > 0")
    )


# ---------------------------------------------------------------------------
# Whole sessions

_MESSAGE = "struct<sent_at:timestamp,message_id:string,content:string,message_type:string,metadata:array<struct<key:string,value:string>>,agent_id:string>"
_CAPTURE = "struct<seq:bigint,section:string,fields:array<struct<key:string,value:string>>>"


def session_archive(sessions: DataFrame, messages: DataFrame, captures: DataFrame) -> DataFrame:
    """Every session of any log, whole: metadata, state, message history and all captured requirements.

    The three logs are folded together: each row goes to its session once, where
    sets drop exact copies and all else is read from the ordered lists. A
    session is one row, however long it is.
    """
    entries = lambda c: F.when(F.col(c).isNotNull(), F.array_sort(F.map_entries(c)))
    row = lambda df, start, message, capture: df.select(
        "session_id", start.cast("struct<created_at:timestamp,user_id:string>").alias("start"),
        message.cast(_MESSAGE).alias("message"), capture.cast(_CAPTURE).alias("capture"),
    )
    none = F.lit(None)
    message = F.struct("sent_at", "message_id", "content", "message_type", entries("metadata").alias("metadata"), "agent_id")
    capture = F.struct("seq", "section", entries("fields").alias("fields"))
    logs = (
        row(sessions, F.struct("created_at", "user_id"), none, none)
        .unionByName(row(messages, none, message, none)).unionByName(row(captures, none, none, capture))
    )
    folded = logs.groupBy("session_id").agg(
        F.max("start").alias("start"), F.array_sort(F.collect_set("message")).alias("m"), F.array_sort(F.collect_set("capture")).alias("c")
    )
    failed = lambda m: F.coalesce(F.exists(m["metadata"], lambda e: e["key"] == "error_type"), F.lit(False))
    inputs = F.filter("m", lambda m: (m["message_type"] == "user_input") | ((m["message_type"] == "system_message") & ~failed(m)))
    as_map = lambda e: F.when(e.isNotNull(), F.map_from_entries(e))
    of = lambda s: F.transform(F.filter("c", lambda c: c["section"] == s), lambda c: as_map(c["fields"]))
    history = F.transform("m", lambda m: F.struct(
        m["sent_at"].alias("sent_at"), m["message_type"].alias("message_type"), m["content"].alias("content"), as_map(m["metadata"]).alias("metadata"),
    ))
    done = reduce(Column.__add__, [(F.size(of(s)) > 0).cast("int") for s in REQUIRED_SECTIONS])
    names = [*REQUIRED_SECTIONS, "conversation_context", "cross_validations"]
    sections = [(F.try_element_at(of(s), F.lit(-1)) if s in SINGLE_SECTIONS else of(s)).alias(s) for s in names]
    return folded.withColumn("last", F.try_element_at(F.filter("m", lambda m: m["message_type"].isin(STATUS_TYPES)), F.lit(-1))).select(
        "session_id", "start.user_id", "start.created_at",
        F.coalesce(_status_of(F.col("last.message_type"), failed(F.col("last"))), F.lit("idle")).alias("status"),
        F.greatest("start.created_at", F.array_max(F.transform(inputs, lambda m: m["sent_at"]))).alias("last_activity"),
        (done * F.lit(100.0) / F.lit(len(REQUIRED_SECTIONS))).alias("completion_percentage"),
        history.alias("message_history"), *sections,
    )
