"""Test report queries against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest

from tests.support import collect_tuples, write_site
from threadmill import catalog

NOON = datetime(2012, 1, 31, 12)
NEXT_DAY = NOON + timedelta(days=1)
NOON_QUESTION_FIELDS = dict(post_type_id=1, creation_date=NOON)

# Each filler word appears eight times, making these the 200 most frequent words.
FILLER_TEXT = " ".join(
    8
    * [
        f"zz{first}{second}"
        for first, second in product("abcdefghij", "abcdefghijklmnopqrst")
    ]
)


def answer(
    post_id: int,
    parent: int | None,
    owner: int | None,
    score: int | None,
    seconds: float,
    **extra_fields,
) -> dict:
    created_at = NOON + timedelta(seconds=seconds)
    fields = dict(
        id=post_id,
        parent_id=parent,
        owner_user_id=owner,
        score=score,
        creation_date=created_at,
    )
    return dict(post_type_id=2, **fields, **extra_fields)


SITE = {
    "site_users": [
        dict(id=1, display_name="Ann", reputation=50, location="Salem or Austin TX"),
        dict(id=2, display_name="Bob", reputation=50, location="portland, OR"),
        dict(id=3, display_name="Cy", reputation=70, location="Town,TX"),
        dict(id=4, display_name="Di", reputation=0, location="Pierre\tSD"),
        dict(id=5, reputation=-1, location="TX"),
    ],
    "site_posts": [
        dict(
            NOON_QUESTION_FIELDS,
            id=10,
            owner_user_id=1,
            tags="<Oil><oil><gear>",
            accepted_answer_id=20,
        ),
        dict(
            NOON_QUESTION_FIELDS,
            id=11,
            owner_user_id=1,
            tags="<gear>",
            accepted_answer_id=10,
        ),
        dict(NOON_QUESTION_FIELDS, id=12, tags="<bell>"),
        answer(20, parent=10, owner=2, score=3, seconds=10.5, tags="<ignored>"),
        answer(21, parent=10, owner=9, score=3, seconds=-60),
        answer(22, parent=11, owner=2, score=None, seconds=110.5),
        answer(23, parent=11, owner=9, score=1, seconds=500),
        answer(24, parent=20, owner=3, score=99, seconds=1),
        answer(25, parent=None, owner=None, score=0, seconds=1),
    ],
    "site_comments": [
        *2
        * [
            dict(id=100, post_id=10, user_id=1, text="hot hot It's", creation_date=NOON)
        ],
        dict(id=101, post_id=20, user_id=1, text="its 😀 hot", creation_date=NEXT_DAY),
        dict(id=102, post_id=22, text="bent hot bent", creation_date=NOON),
        dict(id=103, post_id=24, user_id=2, text="Hot, lost"),
        dict(id=104, post_id=404, user_id=9, text=FILLER_TEXT, creation_date=NOON),
        dict(id=105, post_id=404, user_id=9),
    ],
    "hot_words": [
        dict(word="hot"),
        dict(word="hot"),
        dict(word="It's"),
        dict(word="lost"),
    ],
}

EXPECTED = {
    "audit_references": [
        ("answer_question", 6, 1, 1, 1),
        ("comment_post", 6, 0, 2, 1),
        ("comment_user", 6, 1, 2, 1),
        ("post_owner", 9, 2, 2, 1),
        ("question_accepted", 3, 1, 1, 1),
    ],
    "top_words_by_tag": [
        ("gear", 1, "hot", 4),
        ("gear", 2, "bent", 2),
        ("gear", 3, "its", 2),
        ("oil", 1, "hot", 3),
        ("oil", 2, "its", 2),
    ],
    "hot_word_monthly_trend": [
        ("It's", date(2012, 1, 1), 1, 1),
        ("hot", date(2012, 1, 1), 2, 1),
        ("hot", date(2012, 2, 1), 1, 1),
    ],
    "top_answerers_by_tag": [
        ("gear", 1, 9, None, None, 2, 4),
        ("gear", 2, 2, "Bob", 50, 2, 3),
        ("oil", 1, 2, "Bob", 50, 1, 3),
        ("oil", 2, 9, None, None, 1, 3),
    ],
    "top_users_by_state": [
        ("OR", 1, 1, "Ann", 50),
        ("OR", 2, 2, "Bob", 50),
        ("SD", 1, 4, "Di", 0),
    ],
    "top_distinct_reputations": [
        (1, 3, 70, None, "Cy"),
        (2, 2, 50, None, "Bob"),
        (3, 4, 0, None, "Di"),
    ],
    "user_activity_profile": [
        (1, 50, 2, 0, 2, NOON, NEXT_DAY, 10.5),
        (2, 50, 0, 2, 1, None, None, 9.0),
        (3, 70, 0, 1, 0, None, None, None),
        (4, 0, 0, 0, 0, None, None, None),
        (5, -1, 0, 0, 0, None, None, None),
    ],
    "answer_delay_percentiles_by_tag": [
        ("bell", 1, 0, None, None),
        ("gear", 2, 2, 60.5, pytest.approx(100.5)),
        ("oil", 1, 1, 10.5, 10.5),
    ],
}


@pytest.fixture(scope="module")
def small_site(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("worked"), **SITE)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, small_site, name):
    num_columns = len(EXPECTED[name][0])
    assert [
        row[:num_columns]
        for row in collect_tuples(catalog.discover_queries()[name](spark, small_site))
    ] == EXPECTED[name]
