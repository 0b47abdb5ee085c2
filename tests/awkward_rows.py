"""Synthetic edge-case rows, many deliberately malformed, appended to the small test tables."""

import math
from datetime import UTC, datetime, timedelta

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
PRE_EPOCH = datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=UTC)
FIRST_ID = 1 << 62

TEXTS = [
    None,
    "",
    "   ",
    "\n",
    "\r",
    "NA",
    "null",
    "\\N",
    "Content",
    " A  b\tC\n",
    "end  ",
    "not  don't dont not,",
    "the a",
    "a\x0bb\fc",
    "one\rtwo",
    "one\r\ntwo\r\n",
    '"',
    '""',
    'say "hi", ok',
    "back\\",
    'back\\"slash',
    "#first",
    "\ufeffmarked",
    "nul\x00inside",
    "x\xa0y\u3000z\u2028w\x85v\x1cu",
    "Ünï ÜBER ПРИВЕТ ß",
    "\ufffd 😀 \uff5e",
    "long " * 20_000 + "tail",
]

BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    '[{"text": "a"}]',
    '{"text": "a"} junk',
    '{"text": "a"}{"text": "b"}',
    '{"text": "a"}, {"text": "b"}',
    '{"text": "a"}]',
    '{"text": "a",}',
    '{"text": "cut',
    '{"text": "a"',
    "{'text': 'a'}",
    '{text: "a"}',
    '{"text": "raw\nbreak"}',
    '{"text": "bad \\x escape"}',
    '{"text": "a", "n": NaN}',
    '{"text": "a", "n": 01}',
    '{"text": "a" /* note */}',
    '{"text": null}',
    '{"text": 7}',
    '{"text": 1e999}',
    '{"text": true}',
    '{"text": ["a"]}',
    '{"text": {"k": 1, "k": 2}}',
    '{"Text": "a"}',
    '{"meta": {"text": "a"}}',
    '{"text": ""}',
    '{"text": "7"}',
    ' \n{"text" : " A  b "}\r\n',
    '{"text": "first", "text": "last"}',
    '{"text": 1, "text": "last"}',
    '{"text": {"k": 1, "k": 2}, "text": "last"}',
    '{"text": "first", "text": null}',
    '{"te\\u0078t": "\\ud83d\\ude00 \\u00dc \\"q\\" \\/ \\t"}',
    '{"seal": "x", "text": "a", "seal": [1]}',
    '{"text": "a", "k": 1, "k": {"k": 1, "k": 2}}',
]

UPLOADS = [
    "",
    "Content,Label",
    "\ufeffContent,Label\r\n",
    'Content,Label\n\n"say ""hi"", ok",1\n"two\nlines",0\nback\\,1\n,1\n"",0\nx,\nx,""\n,\n',
    '\ufeffContent,Label\r\n\r\n"a\r\nb","1"\r\nContent,Label\r\nalone\r\na,1,\r\n #x ,0\r\nNA,1',
    'Content,Label\n#tag,1\nx, 1\nx,1.0\nx,yes\nx,01\n""\n \n"""",0\n"a,b",1,"c\nd"\nnull,0\n',
]

# (run, label, score): run 1 has a single class, run 2 a constant score, and run 3 no valid rows.
SCORES = [
    (1, 1, 0.7),
    (1, 1, 0.2),
    (2, 0, 0.5),
    (2, 1, 0.5),
    (3, 1, math.nan),
    (3, 0, math.inf),
    (3, 0, -0.1),
    (3, 2, 0.5003),
    (4, 0, 0.0),
    (4, 0, 0.5005),
    (4, 1, math.nextafter(0.5005, 1)),
    (4, 1, 1.0),
]

_COMMENTS = [(text, label) for text in TEXTS for label in (0, 1)] + [
    ("x", 10),
    ("x", None),
]
_DURATIONS = [math.nan, math.inf, -math.inf, -1.0, None, 0.0, 0.005, 10.0, 10.5]

# Rows to append to each table, as tuples in column order. Lists are doubled to create duplicates.
ROWS_BY_TABLE = {
    "labelled_comments": [
        (FIRST_ID + n, *row, None) for n, row in enumerate(_COMMENTS)
    ],
    "comment_files": [
        (FIRST_ID + n, "upload.csv", NOON, text) for n, text in enumerate(UPLOADS)
    ],
    "predict_requests": [
        *[(FIRST_ID + n, None, None, NOON, body) for n, body in enumerate(BODIES)] * 2,
        (-1, -1, PRE_EPOCH, PRE_EPOCH, '{"text": "the"}'),
        (-2, -1, NOON - timedelta(hours=1), NOON, '{"text": "exactly an hour late"}'),
    ],
    "moderator_verdicts": [
        (FIRST_ID, -1, 1, None),
        (FIRST_ID + 1, -1, 0, None),
        (FIRST_ID + 2, -2, 1, NOON),
        (FIRST_ID + 3, -2, 0, None),
        (FIRST_ID + 4, -2, -1, NOON + timedelta(days=1)),
        (FIRST_ID + 5, FIRST_ID, 1, NOON),
        (FIRST_ID + 6, None, 1, NOON),
    ],
    "access_log": [
        (FIRST_ID + n, "", PRE_EPOCH, "get", "/odd ", (None, 0, 500)[n % 3], seconds)
        for n, seconds in enumerate(_DURATIONS)
    ]
    * 2,
    "past_scores": [(-run, FIRST_ID + n, *row) for n, (run, *row) in enumerate(SCORES)]
    * 2,
    "training_runs": [
        (-1, "a/b=c %", NOON, None, 1, 1),
        (-2, "a/b=c %", NOON, 1, 1, 1),
        (-3, "007", NOON, 1, 1, 1),
        (-4, "", NOON, 1, 1, 1),
    ],
}
