"""A small site dataset in which nearly every row is an edge case. All data, including malformed lines, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import row

# Falls in the daylight saving gap of America/New_York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2012, 3, 11, 2, 30)
OLD = datetime(2011, 1, 31, 23, 45)
NEW = datetime(2013, 7, 1)
MAX_BIGINT = 2**63 - 1
SPECIAL_CHARS_TEXT = ' Can\'t STOP\tcan&#39;t &amp;lt; &NBSP;x &#65;b &apos; &zork; vélo\u00a0😀 "q" <3\r\n\u2028end '

XML_FRAMING_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<things>",
    "",
    " \t",
    "</things>",
]
MALFORMED_LINES = [
    '<row Id="1" UserId="1" Text="cut of',
    '<row Id"=1" UserId="1" />',
    '<row Id="1" UserId="1" Text="this & that" />',
    '<row Id="1" UserId="1" Text="&nbsp;" />',
    '<row Id="1" Origin="a" UserId="1" Origin="b" />',
    '<row Id="1" UserId="1" Text="a < b" />',
    '<row Id="1" UserId="1" /> trailing />',
    '<row Id="1" UserId="1" /><row Id="2" />',
    '<row Id="1" UserId="1"></row>',
    '<row Id="1"UserId="1" />',
    "<rows>",
]


def _make_comment(comment_id, post_id, user_id, creation_date, text):
    return dict(
        id=comment_id,
        post_id=post_id,
        user_id=user_id,
        creation_date=creation_date,
        text=text,
    )


def _post(post_id, post_type_id, owner_user_id, creation_date, **fields):
    return dict(
        id=post_id,
        post_type_id=post_type_id,
        owner_user_id=owner_user_id,
        creation_date=creation_date,
        **fields,
    )


EDGE_CASE_SITE = {
    "site_users": [
        dict(id=-1, reputation=1501, location="lost in space", last_access_date=OLD),
        dict(
            id=1,
            reputation=1500,
            location="Town,TX",
            display_name="",
            last_access_date=NEW,
        ),
        dict(
            id=2,
            reputation=1501,
            location="pierre,\tsd",
            display_name=SPECIAL_CHARS_TEXT,
            last_access_date=DST_GAP_TIMESTAMP,
        ),
        dict(id=3, reputation=-5, location="Salem OR", last_access_date=OLD),
        dict(id=4),
        dict(id=MAX_BIGINT, reputation=MAX_BIGINT, location="SD\u00a0USA in"),
    ],
    "site_posts": [
        _post(
            1,
            1,
            1,
            OLD,
            tags="<Chain><chain><pedals>",
            title="Bike",
            body=SPECIAL_CHARS_TEXT,
            accepted_answer_id=3,
        ),
        _post(
            2,
            2,
            2,
            OLD - timedelta(days=1),
            parent_id=1,
            score=-3,
            body="<p>a<b>b</b> a</p>",
        ),
        _post(
            3, 2, 2, OLD + timedelta(microseconds=1500), parent_id=1, tags="<wheels>"
        ),
        _post(4, 2, 3, OLD, parent_id=3, score=7),
        _post(5, 2, 99, None, parent_id=1, score=1, title="undated words"),
        _post(6, 5, None, OLD, parent_id=1, tags="", body="BIKER\x01"),
        _post(7, None, 1, OLD, parent_id=1, body="bike"),
        _post(8, 1, None, NEW, tags="<chainring><chain>", accepted_answer_id=1),
        _post(9, 1, 2, NEW, tags="<chain><>", title=""),
        _post(10, 2, 2, NEW, parent_id=9),
        _post(11, 2, 1, NEW + timedelta(days=400), parent_id=9),
        _post(12, 2, 1, NEW, parent_id=12),
        _post(13, 1, 3, None, tags="<lonely>"),
        _post(14, 2, 1, NEW),
    ],
    "site_comments": [
        *[_make_comment(1, 1, 1, OLD, "a b c hot hot")] * 3,
        _make_comment(2, 1, 1, OLD + timedelta(minutes=30), "c b a Hot"),
        _make_comment(
            3, 1, 1, OLD + timedelta(minutes=60, microseconds=1), "a b c hot hot"
        ),
        _make_comment(4, 1, None, OLD + timedelta(hours=24), "vélo hot 😀 ｚ"),
        _make_comment(5, 1, 2, OLD + timedelta(hours=24, microseconds=1), "😀 ｚ vélo"),
        _make_comment(6, 3, 2, DST_GAP_TIMESTAMP, SPECIAL_CHARS_TEXT),
        _make_comment(7, 3, 2, DST_GAP_TIMESTAMP, ""),
        _make_comment(8, 404, 99, datetime(1969, 12, 31, 23, 35), "a b c"),
        _make_comment(9, 404, 99, datetime(1970, 1, 1, 0, 25), "a b c"),
        _make_comment(10, None, -1, None, "a b c hot"),
        _make_comment(11, None, 3, NEW, None),
        _make_comment(
            12,
            2,
            1,
            NEW,
            " ".join(a + b for a in "abcdefghijklmno" for b in "abcdefghijklmno"),
        ),
    ],
    "user_dump": [
        *XML_FRAMING_LINES,
        *MALFORMED_LINES,
        row(
            Id=1,
            Reputation=9000,
            LastAccessDate="2013-03-01T00:00:00.000",
            Location="Town, TX, USA",
        ),
        row(
            Id=1, Reputation=4999, LastAccessDate="2009-11-30T23:59:59.999", Location=""
        ),
        row(Id=1, LastAccessDate="2013-02-30T00:00:00.000", Location=" "),
        row(
            Id=" 002 ",
            Reputation=5000,
            LastAccessDate="2012-03-11T02:30:00.000",
            Location="sd",
        ),
        row(Id=4),
        row(Id=-1, Reputation="-0", LastAccessDate="2013-03-01T24:00:00.000"),
        row(Id=5, Reputation=-7, LastAccessDate=""),
        row(Id=MAX_BIGINT, Reputation=1501, LastAccessDate="2024-12-01T00:00:00.000"),
        row(Id=MAX_BIGINT + 1, Reputation=1),
        row(Id=6, Reputation=MAX_BIGINT + 1),
        row(Id="", Reputation="+1"),
        row(Id=7, Reputation="", id=8),
        row(Id=8, Reputation=3, LastAccessDate="2013-03-01 00:00:00.000"),
        "\t<row Id = '9' Reputation='5000' AboutMe=' Id=\"10\" '/>\x01 ",
    ],
    "post_dump": [
        *XML_FRAMING_LINES,
        *MALFORMED_LINES,
        row(
            Id=1,
            PostTypeId=1,
            OwnerUserId=1,
            Tags="<Wheels><wheels>",
            Body="http://en.pedia.example/wiki/Q",
        ),
        row(Id=1, PostTypeId=1, OwnerUserId=1, Title="new\n", Tags="", Body="My BIKE"),
        *[
            row(
                Id=2,
                OwnerUserId=2,
                Body='<a href="HTTP://en.pedia.example/wiki/A&amp;B#c">',
            )
        ]
        * 2,
        row(
            Id=3,
            PostTypeId=2,
            OwnerUserId=2,
            Body="https://de.pedia.example/wiki/x, http://en.pediaXexample/wiki/y",
        ),
        row(PostTypeId=2, OwnerUserId=77, Body="bike http://en.pedia.example/wiki/A"),
        row(Id=4, Body=SPECIAL_CHARS_TEXT, Tags="<chainring>"),
        '<row Id="5" Title="a > b" />',
    ],
    "comment_dump": [
        *XML_FRAMING_LINES,
        *MALFORMED_LINES,
        *[
            row(
                Id=20,
                PostId=1,
                UserId=1,
                Text=SPECIAL_CHARS_TEXT,
                CreationDate="2012-03-11T02:30:00.001",
            )
        ]
        * 2,
        row(
            Id=20,
            PostId=1,
            UserId="01",
            Text="changed",
            CreationDate="2012-03-11T02:59:59.999",
        ),
        row(Id=1, PostId=2, UserId=2, Text="", CreationDate="2012-03-12T02:00:00.000"),
        row(
            PostId=2,
            UserId="abc",
            Text='UserId="5"',
            CreationDate="2012-03-11T05:00:00.000",
            Origin="x",
        ),
        row(
            Id=21,
            PostId=404,
            UserId=-1,
            Score="1.0",
            CreationDate="2012-03-11T05:00:60.000",
            Text="late",
        ),
        row(Id=22, UserId="", UserDisplayName="guest"),
        '<row Id="23" UserId="55" Text=" &#x20;kept&#32; "/>',
        "<row/>",
    ],
    "flagged_dump": [
        *MALFORMED_LINES,
        *[row(Id=1, Text="buy cheap now")] * 2,
        row(Id=1, Text="buy cheap now x y z"),
        row(Id=2, Text="now\tcheap  buy buy"),
        row(Id=3, Text="x y z p q r"),
        row(Id=4, Text="r q p"),
        row(Id=5, Text="buy cheap NOW"),
        row(Id=6, Text="p q r"),
        row(Id=6),
        row(Text="buy cheap now"),
    ],
    "nested_dump": [
        "",
        '<post Id="1" PostTypeId="1" Title="old"/>',
        '<post Id="1" PostTypeId="1" Title=" new "><comments Id="1" Score="9" Text=" a/>b&#xA;"/><comments/></post>',
        '<post Id="2" PostTypeId="2" ParentId="1"><comments Id=" 2" CreationDate="2012-03-11T02:30:00.000"/></post>',
        '<post Id="2" PostTypeId="2" ParentId="1"></post>',
        '<post PostTypeId="4" ParentId="1"/>',
        '<post Id="3" ParentId="1"><comments Id="3"/></post>',
        '<post Id="4" PostTypeId="2" ParentId="2"/>',
        '<post Id="5" PostTypeId="1"/>',
        '<post Id="6" PostTypeId="1"><comments Id="4"/>',
        '<post Id="7" PostTypeId="1"><comments Id="5"/><comments Text="a & b"/></post>',
    ],
    "old_bin_lines": [
        *(
            dict(line_no=line_no, folder="belowAverage", line=line)
            for line_no, line in enumerate(
                [
                    "1\t2\t3",
                    "\t\t -4.5 \tx",
                    "1\t2\tnull",
                    '1\t2\t"7"',
                    "1\t2",
                    "",
                    "1\t2\t1e3",
                    "1\t2\t5.",
                    "1\t2\t+1",
                ]
            )
        ),
        dict(line_no=99, folder="aboveAverage", line="1\t2\tNaN"),
    ],
    "store_entries": [
        dict(host=f"kv{host}.example", hash_name=name, entry_key=key, entry_value=value)
        for host, name, key, value in [
            *((host, "reputation", "1", "old") for host in range(6)),
            (0, "Reputation", "2", "other"),
            (1, "MAR", "1", "old"),
            (1, "MAR", "3", ""),
            (2, "MAR", "1", "misplaced"),
            (5, "NOV", "3", "n/a"),
        ]
    ],
    "hot_words": [dict(word=word) for word in ["hot", "hot", "vélo", "a ", ""]],
    "word_list": [dict(word=word) for word in ["R&D", "<3", '26"', "vélo", "vélo"]],
}
