from portolan.plans import model
from portolan.sources import labels

# A made-up label file with the awkward cases of the real one: quoted codes,
# tabs, ';' '=' and doubled quotes inside labels, a repeated code, comments.
LABEL_FILE = [
    "/* countries */",
    "value ctrycd",
    "   101 =  'NORTH; UPPER'",
    "   /* withdrawn */",
    "   102 =  'O''HARA = X'",
    "   103 =  'EARLIER'",
    "",
    "   103 =  'LATER' ;",
    ";",
    "   999 = 'OUTSIDE'",
    "value $portcd",
    "\t'AAA'\t=\t'ALPHA, AK   '",
    "\t'BBB'\t=\t'NO COMMA'",
    "\t'CCC'\t=\t'ONE, TWO, TX'",
    "\t'DDD'\t=\t'RETIRED: NOWHERE'",
    ";",
]


def _lines(spark):
    return spark.createDataFrame(list(enumerate(LABEL_FILE)), "line_no bigint, line string")


def test_entries_keep_whole_labels_and_skip_non_entries(spark):
    got = sorted(tuple(r) for r in labels.entries(_lines(spark)).collect())
    assert got == [
        ("$portcd", 11, "AAA", "ALPHA, AK"),
        ("$portcd", 12, "BBB", "NO COMMA"),
        ("$portcd", 13, "CCC", "ONE, TWO, TX"),
        ("$portcd", 14, "DDD", "RETIRED: NOWHERE"),
        ("ctrycd", 2, "101", "NORTH; UPPER"),
        ("ctrycd", 4, "102", "O'HARA = X"),
        ("ctrycd", 5, "103", "EARLIER"),
        ("ctrycd", 7, "103", "LATER"),
    ]


def test_countries_later_line_wins_and_ids_rank_codes(spark):
    got = [tuple(r) for r in model.dim_countries(labels.entries(_lines(spark))).orderBy("id").collect()]
    assert got == [(1, "101", "NORTH; UPPER"), (2, "102", "O'HARA = X"), (3, "103", "LATER")]


def test_cities_split_city_and_state(spark):
    got = [tuple(r) for r in model.dim_cities(labels.entries(_lines(spark))).orderBy("id").collect()]
    assert got == [
        (1, "AAA", "ALPHA", "AK"),
        (2, "BBB", "NO COMMA", None),
        (3, "CCC", "ONE", "TWO"),
        (4, "DDD", "RETIRED: NOWHERE", None),
    ]


def test_unclosed_section_runs_to_end(spark):
    lines = spark.createDataFrame([(0, "value modecd"), (1, "1 = 'Air'"), (2, "2 = 'Sea'")], "line_no bigint, line string")
    assert sorted(tuple(r) for r in labels.entries(lines).collect()) == [
        ("modecd", 1, "1", "Air"), ("modecd", 2, "2", "Sea")]


def test_comments_quotes_and_tabs(spark):
    lines = [
        "value modecd",
        "/* withdrawn:",
        "   7 = 'GONE'",
        "   still withdrawn */ 1 = 'AIR /* NOT A COMMENT */ C'",
        "2 /* code */ = 'SEA' /* opens",
        "value other",
        "*/",
        "\t;\t",
        "3 = 'OUTSIDE'",
    ]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    assert sorted(tuple(r) for r in labels.entries(frame).collect()) == [
        ("modecd", 3, "1", "AIR /* NOT A COMMENT */ C"), ("modecd", 4, "2", "SEA")]
