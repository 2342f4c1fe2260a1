"""Ordered keyword rules that assign a risk category and severity to a free-text report."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from lossbook import taxonomy
from lossbook.functions.literals import string_array
from lossbook.functions.patterns import has_whole_word_match

NO_RULE = 0


@dataclass(frozen=True)
class Rule:
    """A regex matched against whole words in lowercase text, and the labels it assigns."""

    pattern: str
    risk_category: str
    severity: str

    def is_found_in(self, lower_text: Column) -> Column:
        """Return whether the pattern occurs in the text."""
        return has_whole_word_match(lower_text, self.pattern)


@dataclass(frozen=True)
class RuleSet:
    """Rules in priority order, numbered from 1, with default labels for unmatched text."""

    rules: tuple[Rule, ...]
    default_category: str = taxonomy.PROCESS_MANAGEMENT
    default_severity: str = "Low"

    def first_match(self, lower_text: Column) -> Column:
        """Return the first matching rule's number, or ``NO_RULE``. Short-circuits on a match."""
        numbered_rules = enumerate(self.rules, start=1)
        matches = [
            when(rule.is_found_in(lower_text), number)
            for number, rule in numbered_rules
        ]
        return coalesce(*matches, lit(NO_RULE))

    def category_of(self, rule_no: Column) -> Column:
        """Return the risk category for a rule number."""
        categories = (
            self.default_category,
            *(rule.risk_category for rule in self.rules),
        )
        return get(string_array(categories), rule_no)

    def severity_of(self, rule_no: Column) -> Column:
        """Return the severity for a rule number."""
        severities = (self.default_severity, *(rule.severity for rule in self.rules))
        return get(string_array(severities), rule_no)


# The built-in keyword patterns with their labels. They match whole words, so a stem such as
# "skimm" does not match "skimming".
BUILT_IN_RULES = RuleSet(
    (
        Rule(
            r"(fraud|unauthorized|embezzl|misappropriat)\b.*\b(employee|staff|insider)",
            taxonomy.INTERNAL_FRAUD,
            "High",
        ),
        Rule(
            r"(access|accessed|viewed)\b.*\b"
            r"(without\b.*\b(business reason|authorization|permission)|personal\s+\w+)",
            taxonomy.INTERNAL_FRAUD,
            "Medium",
        ),
        Rule(
            r"phishing|card fraud|external|hack(ed|er)?|stolen card|skimm",
            taxonomy.EXTERNAL_FRAUD,
            "High",
        ),
        Rule(
            r"discriminat|harassment|workplace injury|safety incident",
            taxonomy.EMPLOYMENT_PRACTICES,
            "Medium",
        ),
        Rule(
            r"mis-?sold|mis-?selling|gdpr|data privacy|customer complaint|suitability",
            taxonomy.CLIENT_PRACTICES,
            "Medium",
        ),
        Rule(
            r"fire|flood\w*|earthquake|vandal\w*|physical damage|branch damage|damaged the",
            taxonomy.PHYSICAL_DAMAGE,
            "High",
        ),
        Rule(
            r"outage|system (down|unavailable)|network fail|server crash|it disruption|failover"
            r"|core banking system",
            taxonomy.BUSINESS_DISRUPTION,
            "High",
        ),
        Rule(
            r"double.?debit|duplicate payment|data entry|manual error|re-?keyed|missed sla"
            r"|settlement fail|batch job bug|processing error",
            taxonomy.PROCESS_MANAGEMENT,
            "Medium",
        ),
    )
)
