"""Small edge-case tables. All data, including the corrupted text, is synthetic."""

from tests.support.tables import (
    CUTOVER,
    MODELS,
    at,
    make_audit_label,
    feature,
    golden,
    make_prediction,
    request,
    review,
    make_stored_model,
)

# (title, body) pairs.
EDGE_CASE_TEXTS = [
    (None, None),
    ("", ""),
    ("NA", "null"),
    ("Good", " \t\x1c\x85\xa0\N{EM SPACE}"),
    ("Good", "12345"),
    (None, "!!!???"),
    (None, "\N{ZERO WIDTH SPACE}"),
    ("a", "b c"),
    ("Not <b", "hidden> a GOOD lamp"),
    ("not", "a good <br\n/>x<y z <>a<> lamp"),
    ("café naïve", "İstanbul \N{KELVIN SIGN}elvin mk3 usb_c don't 𝐚bcd abc𝐝 😀lamp"),
    ("\xa0padded\n", 'quotes "inside", a back\\slash,\r\nline ends\rand a tab\t '),
    ("bad bad bad", "bad bad good good lamp zebra unheard unheard"),
    ("good", "bad"),
    ("t" * 500, "😀" * 4_995 + " good"),
    ("t" * 501, "w " * 2_500 + "x"),
    ("lamp", "é" * 10_000),
    ("lamp", "bad " * 2_500 + "x"),
]

_LABELS = [
    "0",
    "1",
    "0.0",
    "1.0",
    None,
    "",
    "2",
    "-0",
    "1.00",
    " 1",
    "1\n",
    "NA",
    "positive",
    "0",
]
_IDS = [None, None, "", "", "7", "07", " 7", "x", "X", "1.5"]
_TAGS = [None, "", "normal", "Normal", "normal ", "(untagged)", "drifted", "drifted"]


def _cycle(values: list, index: int):
    return values[index % len(values)]


_REVIEWS = [
    review(
        10 * index,
        title=title,
        review_text=text,
        data_version=1 + index % 3,
        review_id=_cycle(_IDS, index),
        reviewer_name=_cycle([None, "", "Ann", "ann", "N/A"], index),
        rating=_cycle(["1", "5", "5.0", "6", None, " 3"], index),
        sentiment=_cycle(_LABELS, index),
    )
    for index, (title, text) in enumerate(EDGE_CASE_TEXTS * 2)
] + [
    review(1001, data_version=4, review_text=None),
    review(1002, data_version=5),
    review(1003, data_version=5, sentiment="0.0"),
    review(1004, data_version=7, review_id="gone", title="", review_text="123"),
    review(1005, data_version=6, review_id="gone"),
    review(1006, data_version=6, review_id="twice", title=None, review_text="ab"),
    review(1007, data_version=6, review_id="twice", title="", review_text="ab"),
    review(1008, data_version=6, review_id="twice", title="a", review_text="b"),
]

_LINES = [
    "",
    " ",
    "\t",
    "\t\t",
    "no tab",
    "good\t1",
    "good\t1",
    "good\t1.0",
    "NA\t0",
    "bad\tNA",
    '"quoted\t0',
    "café\t2",
    "a\t1\textra",
    "x" * 10_000 + "\t0",
    "x" * 10_001 + "\t0",
    "bad\t 0",
]

_DOCUMENTS = [
    ("", 0),
    ("a b", 1),
    ("good lamp", 1),
    ("good lamp", 1),
    ("not a good lamp", 0),
    ("not good", 0),
    ("bad bad bad", 0),
    ("bad bad lamp", 0),
    ("once", 0),
    ("good good", None),
    ("bad lamp", 2),
    ("Odd  SPACING-here lamp", 0),
    ("bad " * 1_500 + "lamp " * 17 + "end", 0),
]

_FEATURES = [
    feature(
        index,
        clean_doc,
        sentiment,
        review_id=_cycle([*_IDS[1:6], "gone", "kept"], index),
    )
    for index, (clean_doc, sentiment) in enumerate(_DOCUMENTS)
]

_REQUESTS = [
    request(
        index,
        text,
        title=title,
        traffic_batch=_cycle(_TAGS, index),
        sent_at=_cycle([CUTOVER, at(10, microseconds=-1), at(40), at()], index),
    )
    for index, (title, text) in enumerate(EDGE_CASE_TEXTS * 2)
]

_LOG = [
    make_prediction(
        3 * index,
        _cycle([0.5, 0.0, 1.0, 0.3, 0.3, 0.7, -0.02, 1.01, 0.45], index),
        logged_at=_cycle(
            [at(), at(microseconds=-1), at(6, hours=23), at(7), at(30)], index
        ),
        title=title,
        review_text=text or "",
        clean_doc=_cycle(_DOCUMENTS, index)[0],
        n_words=index,
        oov_rate=_cycle([0.35, 0.3501, 0.0, 1.5], index),
        latency_ms=_cycle([2.0, 2.0, -1.0, 35.5, 0.125], index // 2),
        model_version=_cycle(["1.0", "1.0", "unknown", ""], index),
        traffic_batch=_cycle(_TAGS, index),
    )
    for index, (title, text) in enumerate(EDGE_CASE_TEXTS * 2)
] + [
    make_prediction(200, sentiment="Positive"),
    make_prediction(201, 0.9, sentiment="negative", confidence=0.2),
    make_prediction(202, logged_at=at(-30_000, minutes=30), model_version="one class"),
]

_AUDITS = [
    make_audit_label(
        3 * index,
        _cycle(["positive", "negative", "negative", "unsure", None], index // 2),
    )
    for index in range(30)
] + [
    make_audit_label(0, "positive"),
    make_audit_label(0, "negative"),
    make_audit_label(6, "positive", at(7)),
    make_audit_label(6, "Negative", at(8)),
    make_audit_label(200, "positive", at(hours=168)),
    make_audit_label(201, "positive", at(hours=168, microseconds=1)),
    make_audit_label(201, "negative", at()),
    make_audit_label(202, "positive", at(-29_999)),
    make_audit_label(202, "negative", at(-29_998)),
    make_audit_label(999, "positive"),
]

_RUN_COLUMNS = (
    "sweep_id",
    "run_id",
    "entry_kind",
    "entry_name",
    "text_value",
    "metric_value",
)
_RUN_RECORDS = [
    dict(zip(_RUN_COLUMNS, values), logged_at=at(minutes=minute))
    for *values, minute in [
        (1, "b", "param", "run_name", "first", None, 0),
        (1, "b", "param", "run_name", "renamed", None, 5),
        (1, "b", "param", "run_name", None, None, 6),
        (1, "b", "metric", "roc_auc", None, 0.875, 1),
        (1, "b", "metric", "roc_auc", None, float("nan"), 2),
        (1, "a", "metric", "roc_auc", None, 0.5, 1),
        (1, "a", "metric", "roc_auc", None, 0.875, 1),
        (1, "a", "metric", "roc_auc", None, 0.875, 1),
        (1, "a", "metric", "accuracy", None, 0.0625, 1),
        (1, "c", "tag", "run_name", "a tag", None, 0),
        (2, "a", "param", "roc_auc", "0.9", None, 0),
        (3, "d", "metric", "roc_auc", None, 0.75, 3),
        (3, "d", "metric", "roc_auc", None, 0.99, 2),
    ]
]

_EDGE_CASE_MODELS = [
    make_stored_model("legacy", None, legacy_meta_json='{"model_version": "1.0"}'),
    make_stored_model("missing", None),
    make_stored_model("cut off", '{"run_id": "c', legacy_meta_json='{"run_id": "old"}'),
    make_stored_model("trailing", '{"run_id": "t"} x'),
    make_stored_model("list", '[{"run_id": "l"}]'),
    make_stored_model("blank", ""),
    make_stored_model("bare", " {} "),
    make_stored_model("flat", '{"metrics": 3, "model_version": "", "run_id": "f"}'),
    make_stored_model(
        "mistyped",
        '{"model_version": 3, "run_name": [], "metrics": {"accuracy": "1", "roc_auc": 1}}',
    ),
]

EDGE_CASE_TABLES = {
    "raw_reviews": _REVIEWS,
    "labelled_lines": [
        {"line_no": 2 * n, "line_text": text} for n, text in enumerate(_LINES)
    ],
    "pages": [
        {"page_id": index, "html": text}
        for index, (_, text) in enumerate(EDGE_CASE_TEXTS)
    ],
    "review_uploads": [],
    "batch_calls": [],
    "review_features": _FEATURES,
    "golden_reviews": [
        golden(
            index,
            text,
            _cycle(["positive", "negative", None, "Negative"], index),
            title=title,
        )
        for index, (title, text) in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "score_requests": _REQUESTS + _REQUESTS[::3],
    "prediction_log": _LOG,
    "audit_labels": _AUDITS,
    "run_records": _RUN_RECORDS,
    "model_store": MODELS["model_store"] + _EDGE_CASE_MODELS,
    "model_terms": MODELS["model_terms"],
}
