"""Small raw tables for tests. All rows are synthetic, and much of the text is intentionally malformed."""

import random
from datetime import UTC, datetime

from tests.support import NAN, numbered_lines

NULL_MARKER = "\\N"

WORKED_EXAMPLE = {
    "titles": [
        (
            "tt0000003",
            "train",
            10,
            "Amélie",
            "Amelie",
            "2000",
            NULL_MARKER,
            "90",
            100.0,
            True,
        ),
        (
            "tt0000001",
            "train",
            20,
            "The Street",
            "Die Straße",
            NULL_MARKER,
            "1990",
            "120",
            300.0,
            False,
        ),
        (
            "tt0000002",
            "train",
            30,
            "Solo",
            None,
            "2010",
            NULL_MARKER,
            NULL_MARKER,
            None,
            True,
        ),
        (
            "tt12345678",
            "train",
            40,
            "Long Id",
            "Long Id",
            "2005",
            NULL_MARKER,
            "60",
            800.0,
            False,
        ),
        ("tt0000004", "train", 50, None, "Niño", "1995", "2000", "100", 600.0, True),
        (
            "tt0000005",
            "validation",
            15,
            "Val",
            "val",
            "1980",
            NULL_MARKER,
            "80",
            50.0,
            None,
        ),
        ("tt0000007", "test", 5, "B", "B", NULL_MARKER, "2020", "70", 10.0, None),
        ("tt0000006", "test", 45, "A", "A", "1970", NULL_MARKER, "110", 30.0, None),
    ],
    "directing": [
        (0, "tt0000003", "d1"),
        (1, "tt0000003", "d2"),
        (2, "tt0000001", "d2"),
        (3, "tt0000002", "d1"),
        (4, "tt0000005", "d1"),
    ],
    "writing": [
        (0, "tt0000003", "w2"),
        (1, "tt0000003", "w1"),
        (2, "tt0000001", "w1"),
        (3, "tt0000002", "w2"),
        (4, "tt0000005", "w2"),
        (5, "tt12345678", "w3"),
    ],
    "mt_ratings": [
        (1, title_no, rating, None)
        for title_no, rating in [
            (3, 8),
            (3, 10),
            (1, 6),
            (12345678, 7),
            (99, 5),
            (6, 4),
        ]
    ],
    "ml_links": [(10, 3), (11, 2), (12, 2), (13, 4)],
    "ml_ratings": [
        (1, movie_id, rating, None)
        for movie_id, rating in [
            (10, 4),
            (10, 5),
            (11, 2),
            (12, 3),
            (12, 4),
            (13, 3.5),
            (77, 1),
        ]
    ],
}

_NEW_YEARS_EVE = datetime(2019, 12, 31, 23, 59, 59, tzinfo=UTC)
_NEW_YEAR = datetime(2020, 1, 1, tzinfo=UTC)
_BEFORE_EPOCH = datetime(1969, 12, 31, 23, tzinfo=UTC)

EDGE_CASE_FILES = {
    "train-2.csv": [
        "tconst,primaryTitle,originalTitle,startYear,endYear,runtimeMinutes,numVotes,label",
        'tt0000020,"A ""B"", C",,1999,\\N,90,12.5,TRUE',
        "",
        'tt0000001,back\\slash,"NA", 2001 ,N/A,null,NaN,false',
        'tt0000021,"never closed,x,1,2,3,4,True',
        "tt0000022,extra,x,1,2,3,4,True,0",
        ",no key,x,1,2,3,4,True",
        "tt0000023,words,x,1,2,3,many,True",
        "tt0000023,exponent,x,1,2,3,1e3,True",
        "tt0000024,label,x,1,2,3,4,yes",
        "tt0000025,carriage\rreturn,x,1,2,3, +4 ,",
    ],
    "train-10.csv": [
        "tt0000099,a header that looks like data,x,1,2,3,4,True",
        "tt0000020,first by name,Ærø,2000,2001,91,7,False",
        "tt0000020,first by name,Ærø,2000,2001,91,7,False",
        'tt0000026,mid"quote,"after"wards,1980,\\N,100,900,True',
    ],
    "train-3.csv": ["only,a,header"],
    "test 100% +1#=?.txt": [
        "h",
        "tt0000020,also in train,,1990,\\N,80,5",
        "tt0000030,Тест,Test,1991,\\N,81,",
        "tt0000030,again,,1992,\\N,82,70",
        "tt0000032,rated,,1993,\\N,83,700",
        "tt0000033,unrated,,1994,\\N,84,7000",
        "tt0000031,with label,,1,2,3,4,True",
    ],
    "test-manifest.json": ['{"complete":true}', "{}"],
    "validation.csv": ["", "tt0000003,moved,,1970,\\N,\\N,3"],
    "Train-draft.csv": [
        "a,b,c,d,e",
        "1,true,1.5,,12345678901234567890",
        ' -2 ,FALSE,2,"NA",0',
        "too,short",
    ],
    "notes.txt": ["not loaded"],
    "writing-1.json": [
        '[{"movie":"tt0000020","writer":"w\\u00e9"},{"note":[1,{}],"writer":"\\\\N","movie":"tt0000030"},'
        '{"movie":"tt0000032"},{"movie":null,"writer":"w\\u00e9"},{},{"movie":"tt0000020","writer":"w\\u00e9"}]'
    ],
    "writing-10.json": [' [ {"movie": "tt0000033", "writer": "w2"} ] '],
    "writing-2.json": ['[{"movie":"tt0000020","writer":"lost"},{"movie":"tt00'],
    "writing-3.json": ["[]"],
    "writing-4.json": ['[{"movie":"tt0000020","writer":"lost"}] and more'],
    "writing-5.json": [""],
    "writing-6.json": ["[{'movie':'tt0000020'}]"],
    "directing-1.json": [
        '{"movie":{"10":"tt0000020","2":"tt0000020","0":"tt0000030","5":null},'
        '"director":{"0":"d3","7":"d9","10":"d1","2":"d2"}}'
    ],
    "directing-2.json": [
        '{"director":{"b":"d1","a":"d2"},"movie":{"c":"tt0000033","a":"tt0000032","b":"tt0000032"}}'
    ],
    "directing-3.json": ['{"movie":{"0":"tt0000020"},"director":{"0":"lost"}'],
    "acting.json": [
        '[{"movie":"tt0000020","actor":"a1"},{"movie":"tt0000020","actor":"a2"}]'
    ],
    "_awards-1.json": ['{"movie":{"0":"tt0000030"},"award":{"0":"x","1":"y"}}'],
    "links.csv": [
        "movieId,titleNo",
        "1,0000020",
        "1,0000020",
        "002,32",
        "3,",
        "4,pending",
        "5",
        'NA,"1"',
        '"6","26"',
    ],
    "ratings-1.csv": [
        "userId,movieId,rating,timestamp",
        "1,1,4.0,1500000000",
        "1,1,4.0,1500000000",
        "2,02,NaN,",
        "2,3,2.5,-5",
        "2,,2.5,1",
        "3,6,5,1",
        "3,9,1,1",
        "3,1,4/5,1",
        "3,1,4.,1",
        "3,1,4,yesterday",
        "1234567890123456789,1,4,1",
        " ",
    ],
    "ratings.dat": [
        "1::0000032::8::1365029107",
        "1::32::11.5::",
        "",
        "2::::6::1",
        "::1::1::1",
        "3::1::1",
        '4::"1"::1::1',
    ],
    "movies-1.dat": [
        '0000020::Ærø: "A, B" (1999)::Drama|War',
        "21::::",
        "22::ends in colon:::Drama",
        "x::y::z",
        "23::cut",
    ],
}

EDGE_CASE_TABLES = {
    "titles": [
        (
            "tt0000001",
            "train",
            2**62,
            "Café",
            "Café",
            " 1990 ",
            NULL_MARKER,
            "+90",
            1.9,
            True,
        ),
        (
            "tt0000002",
            "train",
            7,
            "Œuvre — “x”",
            "Москва ",
            "01991",
            None,
            "95 min",
            2.9,
            False,
        ),
        (
            "tt0000003",
            "train",
            2**40,
            None,
            "\tTwo  words ",
            "",
            "2000",
            "95.5",
            NAN,
            True,
        ),
        (
            "tt0000004",
            "train",
            0,
            "",
            "",
            "-5",
            "2002",
            "1234567890123456789",
            None,
            False,
        ),
        (
            "tt0000005",
            "train",
            5000,
            "Same",
            "same",
            "1992\n",
            "１９９０",
            "100",
            0.0,
            None,
        ),
        (
            "tt12345678",
            "train",
            5001,
            "Þing…",
            None,
            NULL_MARKER,
            NULL_MARKER,
            NULL_MARKER,
            4000.0,
            True,
        ),
        (
            "tt00000006",
            "train",
            9,
            "Padded twice",
            "東京",
            "1980",
            NULL_MARKER,
            "70",
            -2.7,
            False,
        ),
        (
            "TT7",
            "train",
            11,
            "Bad key",
            "Bad key ",
            "1985",
            NULL_MARKER,
            "75",
            1000.0,
            True,
        ),
        (
            "tt0000008",
            "validation",
            3,
            "No numbers",
            None,
            NULL_MARKER,
            NULL_MARKER,
            NULL_MARKER,
            None,
            True,
        ),
        (
            "tt0000009",
            "validation",
            2,
            "None either",
            "Other",
            None,
            NULL_MARKER,
            "",
            NAN,
            None,
        ),
        ("tt0000010", "test", 100, "A", "A", "2000", NULL_MARKER, "90", 10.0, False),
        ("tt0000011", "test", 99, "B", "C", "2010", "2012", "120", 999.0, None),
        (
            "tt0000012",
            "test",
            98,
            "D",
            None,
            NULL_MARKER,
            NULL_MARKER,
            "60",
            None,
            None,
        ),
        ("tt0000013", "test", 97, "E", "É", "1950", NULL_MARKER, "61", 50.5, None),
    ],
    "directing": [
        (50, "tt0000001", "d2"),
        (40, "tt0000001", "d1"),
        (2**55, "tt0000001", "d1"),
        (41, "tt0000002", None),
        (42, "tt0000002", "d1"),
        (43, "tt0000003", NULL_MARKER),
        (44, "tt12345678", NULL_MARKER),
        (45, None, "d1"),
        (46, "tt9999999", "d1"),
        (47, "tt0000008", "d1"),
        (48, "tt0000010", "D1"),
        (49, "tt0000012", "D1"),
    ],
    "writing": [
        (2**60, "tt0000001", "w1"),
        (9, "tt0000001", "w2"),
        (2**33, "tt0000001", "w2"),
        (5000, "tt0000001", None),
        (5001, "tt0000001", NULL_MARKER),
        (10, "tt0000002", None),
        (11, "tt0000003", "w3"),
        (12, "tt12345678", "w1"),
        (13, None, "w2"),
        (2**45, None, None),
        (14, "tt9999999", "w2"),
        (15, "tt0000008", "w1"),
        (16, "tt0000010", "w2"),
        (17, "tt0000011", NULL_MARKER),
        (18, "tt0000012", "w4"),
    ],
    "ml_links": [
        (1, 1),
        (2, 1),
        (3, None),
        (4, 2),
        (5, 777),
        (6, 12345678),
        (7, 10),
        (8, 6),
        (9, 4),
    ],
    "ml_ratings": [
        (1, 1, 4.0, _NEW_YEARS_EVE),
        (1, 1, 4.0, _NEW_YEARS_EVE),
        (1, 2, 1.0, _NEW_YEAR),
        (2, 2, NAN, _NEW_YEAR),
        (2, 1, 2.5, None),
        (2, 3, 5.0, _BEFORE_EPOCH),
        (3, 4, NAN, _NEW_YEAR),
        (3, 4, None, None),
        (3, 5, 3.0, _BEFORE_EPOCH),
        (4, 6, 0.5, _NEW_YEAR),
        (4, 7, 3.5, _NEW_YEAR),
        (4, 8, 3.5, _NEW_YEAR),
        (4, 9, 2.0, _NEW_YEAR),
        (5, 99, 2.0, _NEW_YEARS_EVE),
    ],
    "mt_ratings": [
        (1, 1, 9.0, _NEW_YEAR),
        (1, 2, 12.0, _NEW_YEARS_EVE),
        (1, 2, 12.0, _NEW_YEARS_EVE),
        (2, 2, NAN, _NEW_YEAR),
        (2, 3, None, None),
        (2, None, 5.0, _NEW_YEAR),
        (3, 888, 5.0, None),
        (3, 10, 7.0, _NEW_YEAR),
        (3, 11, 0.0, _BEFORE_EPOCH),
        (3, 12345678, 3.0, _NEW_YEAR),
    ],
    "dump_lines": numbered_lines(EDGE_CASE_FILES)[::-1],
}


def make_learnable_tables(n_titles: int = 1500) -> dict:
    """Return the edge-case tables plus synthetic titles labeled by runtime > 100 minutes, with 5% label noise."""
    rng = random.Random(7)
    tables = {name: list(rows) for name, rows in EDGE_CASE_TABLES.items()}
    for title_no in range(10_000, 10_000 + n_titles):
        tconst = f"tt{title_no:07d}"
        runtime = rng.randint(60, 140)
        split = rng.choice(["train"] * 8 + ["validation", "test"])
        label = (runtime > 100) != (rng.random() < 0.05) if split == "train" else None
        year = rng.choice(["1990", "2005", NULL_MARKER, None])
        votes = rng.choice([5.0, 800.0, NAN])
        tables["titles"].append(
            (
                tconst,
                split,
                title_no,
                "Name",
                None,
                year,
                NULL_MARKER,
                str(runtime),
                votes,
                label,
            )
        )
        tables["writing"].append((title_no, tconst, rng.choice(["w1", "w2", None])))
        if rng.random() < 0.7:
            tables["mt_ratings"].append((1, title_no, rng.randint(0, 10), None))
    return tables
