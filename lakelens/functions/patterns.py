"""Fixed lists the detection and parsing rules depend on.

The values below are part of the definition of the jobs' results and are
kept here as plain text, in their natural order.
"""

from __future__ import annotations

import re

# Column-name fragments that suggest personal or health data.
SENSITIVE_NAME_FRAGMENTS = [
    "patient_name", "first_name", "last_name", "full_name", "ssn", "social_security",
    "member_id", "patient_id", "phone_number", "telephone", "mobile", "email",
    "address", "street", "city", "zip", "zipcode", "date_of_birth", "dob",
    "birth_date", "medical_record_number", "mrn", "account_number",
]

# Personal-data value patterns, as regular expressions searched anywhere in a value.
# Written in the common dialect; \b and \d are meant as ASCII word boundary and digit.
SENSITIVE_VALUE_PATTERNS = {
    "ssn": r"\b\d{3}-?\d{2}-?\d{4}\b",
    "phone": r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b",
    "email": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b",
    "mrn": r"\b(MRN|mrn)\s*:?\s*\d+\b",
    "member_id": r"\b(MEMBER|MBR|ID)\s*:?\s*[A-Z0-9]{6,}\b",
    "date_of_birth": r"\b\d{1,2}/\d{1,2}/\d{4}\b|\b\d{4}-\d{2}-\d{2}\b",
}

# Date formats tried in this order by date-format detection (strptime notation).
DATE_FORMATS = [
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
]

# CSV field texts read as null when a field equals one of them exactly.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Allowed values of the enumerated registry and log columns.
USER_ROLES = ["Administrator", "Catalog Manager", "User", "Viewer"]
MESSAGE_TYPES = ["user_input", "agent_response", "system_message", "tool_execution", "status_update"]
CAPTURE_SECTIONS = [
    "business_opportunity", "data_sources", "data_targets", "nfrs", "consumption_patterns",
    "reusability_requirements", "business_rules", "conversation_context", "cross_validations",
]

_ASCII_WORD = "[A-Za-z0-9_]"
_ASCII_BOUNDARY = f"(?:(?<={_ASCII_WORD})(?!{_ASCII_WORD})|(?<!{_ASCII_WORD})(?={_ASCII_WORD}))"
# tokens that always match word characters only, just before or just after a \b
_WORD_BEFORE = re.compile(r"(\\d|\[A-Z0-9\]|\[0-9\])(\{\d+(,\d*)?\}|\+)?$")
_WORD_AFTER = re.compile(r"^(\\d|\[A-Z0-9\]|\[0-9\]|\((?:[A-Za-z0-9_]+\|)*[A-Za-z0-9_]+\))")


def java_ascii(pattern: str) -> str:
    """The pattern for Spark's (Java's) regex engine with ASCII word boundaries.

    Java 17 treats letters such as 'é' as word characters for ``\\b``; the
    detection rules want the ASCII definition, so ``\\b`` is spelled out:
    as a one-sided look-around when the neighbouring token can only match
    word characters (much cheaper), in full otherwise. ``\\d`` is already
    ASCII in Java.
    """
    out, i = [], 0
    while i < len(pattern):
        if pattern.startswith(r"\b", i):
            before, after = "".join(out), pattern[i + 2:]
            if _WORD_AFTER.match(after):
                out.append(f"(?<!{_ASCII_WORD})")
            elif _WORD_BEFORE.search(before) and (not after or after.startswith("|")):
                out.append(f"(?!{_ASCII_WORD})")
            else:
                out.append(_ASCII_BOUNDARY)
            i += 2
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


# Literal texts a value must contain for a pattern to match at all (cheap pre-filter).
PATTERN_REQUIRES = {
    "email": ["@"],
    "mrn": ["MRN", "mrn"],
    "member_id": ["MEMBER", "MBR", "ID"],
}

# Simple regular expressions a value must match for a pattern to match at all (cheap pre-filter).
PATTERN_PREFILTER = {
    "ssn": "[0-9]{3}",
    "phone": "[0-9]{3}",
    "date_of_birth": "[0-9][/-]",
}


# A character that is not a letter, digit, underscore or white space (Unicode classes).
SPECIAL_CHAR_CLASS = r"[^\p{L}\p{N}_\s\p{Z}\x{85}\x{1C}-\x{1F}]"
