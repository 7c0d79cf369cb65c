"""Personal-data rules and the scan that turns a text column into a label array.

Each rule is a (label, pattern, ignore_case) triple, evaluated as an unanchored search
(``rlike``).  Patterns are Java regular expressions run with ``(?U)`` so that ``\\w``, ``\\d``,
``\\s`` and ``\\b`` are Unicode-aware: 'é' is a word character and any Unicode digit
is a digit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    pattern: str
    ignore_case: bool = False
    # Pattern used for the search when it differs from ``pattern`` but finds a match on
    # exactly the same texts (only existence matters for a rule).
    search_pattern: str | None = None
    # Pattern whose first group takes the matches of ``pattern`` one after another, when that
    # would take too long; other text that it matches is only passed over.
    find_pattern: str | None = None

    @property
    def _flags(self) -> str:
        return "(?U)" + ("(?i)" if self.ignore_case else "")

    @property
    def java_pattern(self) -> str:
        return self._flags + (self.search_pattern or self.pattern)

    @property
    def java_find_pattern(self) -> str:
        return self._flags + (self.find_pattern or f"({self.pattern})")


# The seven screening rules, in the order their labels are reported.
# Labels and patterns must stay exactly as written: the stored logs use these labels.
RULES: tuple[Rule, ...] = (
    Rule("pii_ssn", "SSN", r"\b\d{3}-\d{2}-\d{4}\b"),
    # As written, the e-mail pattern backtracks quadratically on long runs such as
    # "a.a.a.…".  The search form below matches a text exactly when the written one does:
    # a word character, then only dots or dashes up to "@", then a dotted domain.  The find form
    # reads each run of name characters once: as the start of an address, or else as a whole.
    Rule("pii_email", "Email", r"\b[\w.-]+@[\w.-]+\.\w+\b",
         search_pattern=r"\w[.-]*@[\w.-]+\.\w",
         find_pattern=r"(?:(?!\b)[.-]++)?(\b[\w.-]++@[\w.-]+\.\w+\b)|[\w.-]++@?"),
    Rule("pii_phone", "Phone", r"\(?\d{3}\)?[\s.-]\d{3}[\s.-]\d{4}"),
    Rule("pii_credit_card", "Credit card", r"\b\d{4}[\s-]\d{4}[\s-]\d{4}[\s-]\d{4}\b"),
    Rule("pii_bank_account", "Bank account", r"\b\d{3}-\d{3}-\d{4}\b"),
    Rule("pii_routing_number", "Routing number", r"\brouting\s+number\b", ignore_case=True),
    Rule("pii_account_number", "Account number", r"account\s+number[\s:]+[\d-]+",
         ignore_case=True),
)

RULES_BY_NAME = {r.name: r for r in RULES}
LABELS: tuple[str, ...] = tuple(r.label for r in RULES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_fires(text: Column | str, rule: Rule) -> Column:
    """Boolean column: does ``rule`` find a match anywhere in ``text``?  Null text gives null."""
    return _col(text).rlike(rule.java_pattern)


def scan_labels(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Labels of the rules that fire on ``text``, in rule order, each at most once.

    A clean or empty text gives an empty array; a null text gives null, so that a missing
    prompt can never look clean.
    """
    t = _col(text)
    hits = F.array(*[F.when(rule_fires(t, r), F.lit(r.label)) for r in rules])
    return F.when(t.isNotNull(), F.array_compact(hits))


def label_string(labels: Column | str) -> Column:
    """The stored form of a label array: labels joined with ', ', or 'none' when empty."""
    a = _col(labels)
    return F.when(F.size(a) > 0, F.array_join(a, ", ")).otherwise(F.lit("none"))


def found_texts(text: Column | str, rule: Rule) -> Column:
    """The texts that ``rule`` matches in ``text``, from left to right without overlap."""
    t = _col(text)
    found = F.regexp_extract_all(t, F.lit(rule.java_find_pattern), F.lit(1))
    return F.when(rule_fires(t, rule), F.filter(found, lambda x: x != "")).otherwise(
        F.array().cast("array<string>"))


def _covered(text: Column, rule: Rule) -> Column:
    """For each character of ``text`` whether it lies in a match of ``rule``."""
    pattern = F.lit(rule.java_find_pattern)
    parts = F.arrays_zip(F.split(text, rule.java_find_pattern).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("read"),
                         F.regexp_extract_all(text, pattern, F.lit(1)).alias("match"))
    size = lambda part: F.coalesce(F.length(part), F.lit(0))
    return F.flatten(F.transform(parts, lambda p: F.concat(
        F.array_repeat(F.lit(False), size(p["before"]) + size(p["read"]) - size(p["match"])),
        F.array_repeat(F.lit(True), size(p["match"])))))


def redact(text: Column | str, mark: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` with ``mark`` in place of each unbroken run of characters that any rule matches.

    Each rule is matched against the unchanged text.  Null stays null.
    """
    t = _col(text)
    covers = F.array_compact(F.array(*[F.when(rule_fires(t, r), _covered(t, r)) for r in rules]))
    # As the variable of a function an array is computed once, not again for each character.
    let = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    hidden = let(covers, lambda each: F.transform(F.element_at(each, 1), lambda _, i: F.exists(
        each, lambda cover: F.get(cover, i))))
    redacted = let(hidden, lambda hide: F.array_join(F.transform(F.split(t, ""), lambda char, i: F.when(
        ~F.get(hide, i), char).when((i > 0) & F.get(hide, i - 1), "").otherwise(mark)), ""))
    return F.when(reduce(Column.__or__, (rule_fires(t, r) for r in rules)), redacted).otherwise(t)
