"""Compare weighted-vote label consensus with a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from lossbook.plans.labeling.agreement import compute_consensus
from lossbook.sources.tables import read_table
from tests.support import Rows, assert_same_rows, collect_rows


def compute_expected_consensus(labels: Rows, max_passes: int) -> Rows:
    votes = defaultdict(dict)
    for label in sorted(
        labels, key=lambda label: (label["labeled_at"], label["label_id"])
    ):
        if label["risk_category"] is not None:
            votes[label["report_id"]][label["analyst_id"]] = label["risk_category"]
    weights = {label["analyst_id"]: 1.0 for label in labels}

    def sum_votes(report_id: int) -> Counter:
        totals = Counter()
        for analyst, category in votes[report_id].items():
            totals[category] += weights[analyst]
        return totals

    def get_top_category(totals: Counter) -> str:
        return min(
            name
            for name, total in totals.items()
            if total >= max(totals.values()) - 1e-9
        )

    consensus = None
    for _ in range(max_passes):
        previous, consensus = consensus, {
            report_id: get_top_category(sum_votes(report_id)) for report_id in votes
        }
        for analyst in weights:
            agreements = [
                report_votes[analyst] == consensus[report_id]
                for report_id, report_votes in votes.items()
                if analyst in report_votes and len(report_votes) > 1
            ]
            weights[analyst] = (sum(agreements) + 1) / (len(agreements) + 2)
        if consensus == previous:
            break
    return [
        {
            "report_id": report_id,
            "risk_category": category,
            "votes": len(votes[report_id]),
            "support": sum_votes(report_id)[category] / sum_votes(report_id).total(),
        }
        for report_id, category in consensus.items()
    ]


@pytest.mark.parametrize(
    ("data", "max_passes"),
    [("awkward_dir", 10), ("empty_dir", 10), ("sample_dir", 10), ("sample_dir", 2)],
)
def test_consensus_matches_reference_implementation(request, spark, data, max_passes):
    labels_df = read_table(spark, request.getfixturevalue(data), "analyst_labels")
    expected = compute_expected_consensus(collect_rows(labels_df), max_passes)
    assert_same_rows(collect_rows(compute_consensus(labels_df, max_passes)), expected)
