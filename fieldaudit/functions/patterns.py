"""Default text-extraction patterns for decoded service reports.

The patterns are plain regular expressions, matched case-insensitively with
the dot matching line breaks; a capture is group 1 of the first match,
stripped, or null when nothing matches. Callers may pass their own
:class:`ReportPatterns` to adapt to other report layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

# Java regex flags that give the documents' intended reading:
#   i, u  case-insensitive, Unicode-aware
#   s     dot matches line breaks
#   d     only '\n' ends a line, so '$' behaves as in common scripting engines
#   U     \s, \d, \w and \b follow Unicode (no-break spaces count as space)
SEARCH_FLAGS = "(?isudU)"
# Case-sensitive search, still Unicode-aware for \d and \b.
CASE_SENSITIVE_FLAGS = "(?dU)"
# Case-insensitive search without dot-all, for short single-line checks.
WORD_FLAGS = "(?iudU)"


@dataclass(frozen=True)
class ReportPatterns:
    """Extraction patterns; each holds one capturing group where a value is read."""

    # Report number after the report caption (English or Dutch).
    report_id: str = r"(?:Service\s*report|Servicerapport)\s*#?\s*(\d+)"
    # Clock times after their captions; the first digits must form the time.
    arrival: str = r"(?:Time of Arrival|Arrival)[^\d]*([0-2]?\d:[0-5]\d)"
    departure: str = r"(?:Time of Departure|Departure)[^\d]*([0-2]?\d:[0-5]\d)"
    total_time: str = r"(?:Total time spent working|Working hours)[^\d]*([0-2]?\d:[0-5]\d)"
    # Sections, each running to the next known caption or the end.
    attributes: str = r"Attributes\s*:?\s*(.*?)(?:Executed maintenance|Comments|Signature|$)"
    comments: str = r"(?:Comments|Notes)\s*:?\s*(.*?)(?:Signature|Executed maintenance|Situation on arrival|$)"
    # An attributes block counts as filled with a digit or a unit (case-sensitive).
    attributes_filled: str = r"\d|\bV\b|\bA\b|\bL\b|\bbar\b|\b°C\b"
    # Problem cues, searched anywhere in the document.
    pump_leak: str = r"fuel\s+polisher\s+pump.*leak"
    level_indicator: str = r"fuel\s+level\s+indicator.*(not|fault|replace)"
    repair_advice: str = r"(repair|replacement)\s+(advice|advies)"
    run_log_line: str = r"(Record data on run log[^\n]*)"
    run_log_bad: str = r"(not|n/?a|ordered|missing|later|resched)"
    # Words in the comments that show a leak was acted on.
    remedy: str = r"(action|remedy|repaired|replaced|vervangen)"


DEFAULT_PATTERNS = ReportPatterns()

# Times that mean "no working time recorded".
ZERO_TIMES = ("0:00", "00:00")

# Length of the excerpts kept in structured records.
EXCERPT_CHARS = 400
