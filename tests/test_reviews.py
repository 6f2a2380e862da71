"""Tests for validating and merging reviews. All reviews, model responses and keys are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest

from tablevet import ChatEndpoint
from tablevet.chat import get_configured_model
from tablevet.operators.review import PROPOSALS_SCHEMA, validate_reviews
from tablevet.queries.reviews import model_table_review
from tablevet.support.frames import create_local_df
from tests.brute.datasets import PROPOSAL_LISTS, Dataset, rank_issues
from tests.helpers import (
    assert_rows_approx_equal,
    configured,
    diagnose,
    collect_by_key,
    collect_rows,
    make_table,
)
from tests.test_diagnosis import ISSUE_COLUMNS

TABLES = [
    make_table("teams", team_id=[1, 2, 3], label=["a", "b", "c"]),
    make_table(
        "staff",
        staff_id=range(1, 7),
        team_id=[1, 2, 3] * 2,
        city=["Rotterdam", "Rotterdam ", "Roterdam", "Delft", "N/A", None],
        grade=[1, 2, 2, 3, 3, None],
        desk=list("ppqqrr"),
        floor=[1, 1, 2, 2, 3, 3],
    ),
    make_table("rooms", room_no=[11, 12]),
]


def make_review(review_id, table_name="staff", **proposals):
    review_key = {"review_id": review_id, "table_name": table_name}
    return review_key | dict.fromkeys(PROPOSAL_LISTS) | proposals


def role(column_name, semantic_role, reason="because"):
    return {
        "column_name": column_name,
        "semantic_role": semantic_role,
        "reason": reason,
    }


def suspect(value, fix=None, confidence=0.5):
    details = {
        "issue_type": "other",
        "suggested_value": fix,
        "reason": "",
        "confidence": confidence,
    }
    return {"column_name": "city", "cell_value": value} | details


def make_missing_assessment(column_name, is_expected, reason):
    return {"column_name": column_name, "is_expected": is_expected, "reason": reason}


def create_reviews_df(spark, reviews):
    return create_local_df(
        spark, reviews, f"review_id bigint, table_name string, {PROPOSALS_SCHEMA}"
    )


REVIEWS = [
    make_review(
        3,
        role_corrections=[role("desk", "flag", "third"), role("desk", "flag", "again")],
    ),
    make_review(1, role_corrections=[role("desk", "text"), role("team_id", "measure")]),
    make_review(
        2,
        role_corrections=[role("floor", "foreign_key", "stays"), role("floor", "text")],
    ),
    make_review(4, role_corrections=[role("grade", "measure"), role("DESK", "date")]),
    make_review(
        5,
        missing_assessments=[
            make_missing_assessment("city", False, "no"),
            make_missing_assessment("city", True, "remote staff"),
        ],
    ),
    make_review(
        6,
        missing_assessments=[
            make_missing_assessment("city", True, "later"),
            make_missing_assessment("grade", False, "no"),
        ],
    ),
    make_review(
        7,
        missing_assessments=[make_missing_assessment("grade", True, "rejected")],
        role_corrections=[None],
    ),
    *[
        make_review(
            8,
            suspected_values=[
                suspect(" Rotterdam", "Rome", 0.456),
                suspect("Atlantis"),
            ],
        )
    ]
    * 2,
    make_review(
        9, suspected_values=list(map(suspect, ["Roterdam", "Roterdam ", "", "N/A"]))
    ),
    make_review(10, suspected_values=[suspect("Delft", "")] * 1000),
    make_review(11, "elsewhere", suspected_values=[suspect("Delft")]),
]


@pytest.fixture(scope="module")
def reviewed(spark):
    return diagnose(spark, *TABLES, reviews=create_reviews_df(spark, REVIEWS))


def test_rejects_review_with_any_invalid_proposal(spark):
    invalid_proposals = [
        suspect("x", confidence=c) for c in (1.01, -0.1, float("nan"), None)
    ]
    reviews = [
        make_review(1),
        make_review(
            2,
            suspected_values=[
                suspect("x", confidence=0.0),
                suspect("", confidence=1.0),
            ],
        ),
        make_review(
            3, suspected_values=[*invalid_proposals, suspect(None), suspect("x")]
        ),
        make_review(
            4, role_corrections=[role("a", "Text"), role(None, "text", None), None]
        ),
        make_review(5, missing_assessments=[make_missing_assessment("a", None, "why")]),
    ]
    actual = collect_by_key(
        validate_reviews(create_reviews_df(spark, reviews * 2)), "review_id"
    )
    fields = ("proposal_count", "invalid_count", "is_valid")
    assert [
        tuple(map(actual[review_id].get, fields)) for review_id in sorted(actual)
    ] == [
        (0, 0, True),
        (2, 0, True),
        (6, 5, False),
        (3, 3, False),
        (1, 1, False),
    ]


def test_reviewed_issues_match_brute_force(reviewed):
    issues = collect_rows(reviewed.issues)
    assert_rows_approx_equal(
        issues, rank_issues(Dataset(TABLES).reviewed_findings(REVIEWS)), ISSUE_COLUMNS
    )
    assert "ISS-1000" in {issue["issue_id"] for issue in issues}


def test_role_corrections_apply_in_order_and_skip_foreign_keys(reviewed):
    fields = ("semantic_role", "previous_role", "role_reason")
    staff_columns = collect_by_key(
        reviewed.columns.where("table_name = 'staff'"), "column_name"
    )
    assert tuple(map(staff_columns["desk"].get, fields)) == ("flag", "text", "third")
    assert tuple(map(staff_columns["floor"].get, fields)) == (
        "foreign_key",
        "measure",
        "stays",
    )
    assert tuple(map(staff_columns["team_id"].get, fields)) == (
        "foreign_key",
        None,
        None,
    )
    assert tuple(map(staff_columns["grade"].get, fields)) == ("measure", None, None)


def test_confirms_only_suspected_values_present_in_data(reviewed):
    confirmed = collect_rows(reviewed.confirmed_suspects)
    match_counts = {
        row["entry"]["cell_value"]: row["matching_rows"] for row in confirmed
    }
    assert match_counts == {
        " Rotterdam": 2,
        "Roterdam ": 1,
        "": 1,
        "N/A": 1,
        "Delft": 1,
    }


def test_logs_rejections_and_counts_reviewed_tables(reviewed):
    unreviewed = collect_by_key(
        reviewed.errors.where("stage = 'unreviewed'"), "table_name"
    )
    assert unreviewed.keys() == {"teams", "rooms"}
    [error] = collect_rows(reviewed.errors.where("stage != 'unreviewed'"))
    assert (error["stage"], error["table_name"]) == ("review", "staff")
    assert error["message"].startswith("Review 7 ")
    [summary] = collect_rows(reviewed.summary)
    assert (summary["tables_reviewed"], summary["model_status"]) == (1, "partial")


def test_review_status_reports_applied_changes(reviewed):
    fields = "answers_count rejected_count is_reviewed roles_changed gaps_waived issues_added"
    status = collect_by_key(reviewed.review_status, "table_name")
    assert [status["staff"][field] for field in fields.split()] == [
        10,
        1,
        True,
        2,
        1,
        1004,
    ]
    assert [status["rooms"][field] for field in fields.split()] == [
        0,
        0,
        False,
        0,
        0,
        0,
    ]
    assert status["rooms"]["score_before"] == status["rooms"]["score_after"] == 100
    assert status["staff"]["score_before"] > status["staff"]["score_after"] == 0


def test_review_job_distinguishes_valid_malformed_and_hallucinated_responses(
    spark, data_dir
):
    def fake_model(instructions, prompt):
        payload = json.loads(prompt)
        assert payload["business_context"] == "Made-up trade"
        column = payload["columns"][1]
        base_proposal = {
            "column_name": column["column_name"],
            "issue_type": "other",
            "reason": "odd",
        }
        proposals_by_table = {
            "categories": base_proposal
            | {"cell_value": column["sample_values"][0], "confidence": 0.5},
            "shippers": base_proposal | {"cell_value": "Invented", "confidence": 0.5},
            "employees": base_proposal | {"cell_value": "Too sure", "confidence": 7},
        }
        if payload["table_name"] == "products":
            return "It looks fine to me."
        return json.dumps(
            {"suspected_values": [proposals_by_table[payload["table_name"]]]}
        )

    with configured(spark, {"spark.tablevet.businessContext": "Made-up trade"}):
        actual = collect_by_key(
            model_table_review(spark, data_dir, fake_model), "table_name"
        )
    outcomes = {
        name: (row["status"], row["confirmed_count"]) for name, row in actual.items()
    }
    assert outcomes.pop("categories") == ("reviewed", 1)
    assert outcomes.pop("shippers") == ("reviewed", 0)
    assert set(outcomes.values()) == {("rejected", 0)}
    assert "out of range" in actual["employees"]["causes"][0]
    assert "not a review" in actual["products"]["causes"][0]
    assert "KeyError" in actual["trade_orders"]["causes"][0]


def test_model_adds_reviews_and_narrative_and_its_errors_are_non_fatal(spark):
    proposals = {"suspected_values": [suspect("Delft"), suspect("Invented")]}

    def fake_model(instructions, prompt):
        payload = json.loads(prompt)
        if payload.get("table_name") == "teams":
            raise TimeoutError("no answer")
        if payload.get("table_name") == "rooms":
            return '{"role_corrections": "none, I think"}'
        if "columns" in payload:
            assert "Delft" in payload["columns"][2]["distinct_values"]
            return f"```json\n{json.dumps(proposals)}\n```"
        return f"{payload['tables_count']} tables were examined."

    diagnosis = diagnose(spark, *TABLES, model=fake_model)
    llm_issues = collect_rows(diagnosis.issues.where("detected_by = 'llm'"))
    assert [issue["examples"] for issue in llm_issues] == [["Delft"]]
    [summary] = collect_rows(diagnosis.summary)
    assert (summary["narrative"], summary["tables_reviewed"]) == (
        "3 tables were examined.",
        1,
    )
    errors = collect_by_key(diagnosis.errors.where("stage = 'review'"), "table_name")
    assert errors.keys() == {"teams", "rooms"}
    assert "TimeoutError: no answer" in errors["teams"]["message"]


def test_chat_endpoint_retries_only_transient_errors(monkeypatch):
    statuses, requests = [429, 503, 200, 401], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", None, None
            )
        return io.BytesIO(b'{"choices": [{"message": {"content": "fine"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("TABLEVET_MODEL_KEY", "made-up-key")
    endpoint = ChatEndpoint("https://models.example/chat", "small", pause_seconds=0)
    assert endpoint("rules", "question") == "fine"
    assert requests[-1].get_header("Authorization") == "Bearer made-up-key"
    messages = json.loads(requests[-1].data)["messages"]
    assert [message["content"] for message in messages] == ["rules", "question"]
    with pytest.raises(urllib.error.HTTPError):
        endpoint("rules", "question")
    assert len(requests) == 4


def test_model_is_disabled_unless_set_in_session_conf(spark):
    assert get_configured_model(spark) is None
    conf = {
        "spark.tablevet.model.url": "https://models.example",
        "spark.tablevet.model.name": "m",
    }
    with configured(spark, conf):
        assert get_configured_model(spark) == ChatEndpoint(
            "https://models.example", "m"
        )
