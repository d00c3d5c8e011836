"""Edge-case rows for every input table. All text, including the malformed records, is synthetic."""

NAN, INFINITY = float("nan"), float("inf")

_STANDARD_TEXT = "1、检查灭火器是否过期，通道不得堵塞；LED灯ok。"
_LONG_REPORT = "灭火器已经过期，通道严重堵塞。今日OK更换!" * 20

HAZARD_REPORTS = [
    (1, "消防", "器材", "灭火器", _STANDARD_TEXT, "灭火器过期", 0),
    (2, "消防", "器材", "灭火器", _STANDARD_TEXT, "灭火器过期", 1),
    (3, "消防", "器材 ", None, _STANDARD_TEXT, _STANDARD_TEXT, 1),
    (5, "消防", None, "", _STANDARD_TEXT, None, 1),
    (8, None, None, None, None, None, None),
    (13, "电气", "器材", "灭火器", "", "", 0),
    (
        21,
        "电气",
        "线路",
        "𠀀",
        "电线是否老化",
        '𠀀😀电线老化é，LED灯OK,ok已经更换\r\n"abc123\\',
        0,
    ),
    (34, "电气", "线路", "ｚ", "电线是否老化", _LONG_REPORT, 0),
    (55, "unlabelled", "线路", "ｚ", "通道是否畅通", " 　通道 堵塞　", None),
    (89, "电气", "线路", "Z", "甲乙丙丁戊", "丁戊己甲乙", 1),
    (144, "电气", "线路", "z", "通道是否畅通", "正常", 1),
    (
        233,
        "消防",
        "器材",
        "z",
        "通道是否畅通",
        "更换一二三四过期;更换一二三四五老化",
        0,
    ),
    (377, "消防", "器材", "z", None, "无" * 128, None),
    (-610, "消防", "器材", "z", "无", "无" * 129, None),
]

USER_PROFILES = [
    (1, 1, 1.0, 10.0, "[7,8]", "[10,40]", "a_b", "c", "m", "x"),
    (2, 0, 2.0, 9.0, "[7, 8, 9]", "[20, 10]", "a", "c_a", "m", "X"),
    (3, None, None, None, "[]", "[]", "a_b", "c", "m", "x"),
    (4, None, 1.0, 9.0, None, None, "b", "c_a", None, ""),
    (
        5,
        1,
        1.0,
        10.0,
        "[7,7,7]",
        "[1.7E12,1700000000000.75,1700000000000]",
        "b",
        "c_a",
        "only_train",
        "",
    ),
    (6, 0, 1.0, 10.0, "[7,8", "[1,2]", "-1", "-1", "m ", "x"),
    (7, None, 2.0, 10.0, "[9,10,11]", "[0,5,?]", "-1", "c", "only_test", None),
    (8, 1, 2.0, 9.0, "[1,null]", "[1,2]", "a", "c", "m", "x"),
    (9, 0, 2.0, 9.0, "[7.0]", "[1]", "a", "c", "m,2", "x"),
    (
        10,
        None,
        2.0,
        9.0,
        " [ 9 ,-3 ] ",
        "[-0.5,253402300800000,3]",
        "a",
        "c",
        "m,2",
        "x",
    ),
    (11, 1, None, 9.0, "[7]x", "[01]", None, None, "m", "x"),
    (
        -12,
        0,
        1.0,
        None,
        str(list(range(300))),
        str([time // 3 for time in range(300, 0, -1)]),
        "a",
        "c",
        "m",
        "x",
    ),
    (1 << 40, None, 1.0, 9.0, "[8]", "[0]", "a", "", "m", "x"),
]

TAG_LOG = [
    (1, 1, 7, 40, 0),
    (1, 1, 7, 40, 0),
    (2, 1, None, 50, 0),
    (3, 1, 9, 50, 0),
    (4, None, 7, 60, 0),
    (5, 2, 7, None, 0),
    (6, 999, 7, 1_712_000_000_000, 0),
    (7, 999, 8, 1_712_000_000_001, 0),
    (8, 3, 8, 1_712_000_000_003, 0),
    (9, 3, 8, 1_712_000_000_003, 0),
    (10, 4, None, 0, 0),
    *[(100 + step, 5, step, 1_712_000_000_000 - step // 2, 0) for step in range(25)],
]

_REPORT_RECORDS = [
    ("train.csv", "id,level_1,level_2,level_3,level_4,content,label"),
    ("test.csv", "id,level_1,level_2,level_3,level_4,content"),
    ("train.csv", "id,level_1,level_2,level_3,level_4,content"),
    ("train.csv", '1,a, b ,null,"电线,是否""老化""","电线\r\n老化\\",1'),
    ("train.csv", '1,,"",,,,0'),
    ("test.csv", '007,a,b,c,通道是否畅通,""""'),
    ("test.csv", "2,a,b,c,通道是否畅通,通道堵塞"),
    ("test.csv", "2,a,b,c,通道是否畅通,通道堵塞"),
    ("test.csv", "3,a,b,c,d,"),
    ("test.csv", "2,a,b,c,d,e,1"),
    ("train.csv", None),
    ("train.csv", ""),
    ("other.csv", "1,a,b,c,d,e,1"),
    ("train.csv", '1,a,b,c,d,"e,1'),
    ("train.csv", '1,a,b,c,d,e"f,1'),
    ("train.csv", '1,a,b,c,d,"e"f,1'),
    ("train.csv", "１,a,b,c,d,e,1"),
    ("train.csv", "1234567890123456789,a,b,c,d,e,2"),
    ("train.csv", '"1\n",a,b,c,d,e,1'),
    ("train.csv", "1,a,b,c,d,e,"),
    ("train.csv", "1,a,b,c,d,e,1.0"),
]
_USER_RECORDS = [
    ("train.txt", '1,0,2,3.0,"[1,2]","[1.5,2E3,4]",p,c,"m,1",k'),
    ("apply_new.txt", "1,,,[1,,,,,"),
    ("train.txt", "2,1,1.0,1.0,[],[],p,c,m, k "),
    ("train.txt", "2,x,1.0,1.0,[],[],p,c,m,k"),
    ("train.txt", "500,1,1.0,1.0,[5],[6],p,c,m,k"),
    ("train.txt", "500,1,1.0,1.0,[5],[6],p,c,m,k"),
    ("train.txt", "501,1,1.5,,[5],[6],p,c,m,k"),
    ("train.txt", "502,1,,-1,[5],[6],p,c,m,k"),
    ("train.txt", ",1,1.0,1.0,[5],[6],p,c,m,k"),
    ("train.txt", "pid,label,gender,age,tagid,tagtime,province,city,model,make"),
    ("apply_new.txt", "503,1,1.0,1.0,[5],[6],p,c,m,k"),
    ("apply_new.txt", None),
]

REPORT_SCORES = [
    (1, "text", 0, 0, -2.0),
    (1, "text", 0, 0, -2.0),
    (1, "text", 0, 0, -1.0),
    (1, "text", 1, 0, 0.5),
    (1, "pair", 0, 0, 0.25),
    (2, "text", 0, 0, 1.5),
    (2, "text", 0, 1, NAN),
    (2, "pair", 0, 0, 0.25),
    (3, "text", 0, 0, -0.5),
    (3, "pair", 0, 0, INFINITY),
    (5, "text", 0, 0, None),
    (8, "text", 0, 0, 3.0),
    (8, "pair", 3, 0, -INFINITY),
    (8, "pair", 4, 0, 0.0),
    (13, "text", 2, 0, -4.0),
    (13, "another", 2, 0, -4.0),
    (21, "another", 2, 0, 4.0),
    (55, "text", 0, 0, 3.0),
    (377, "text", 0, 0, -9.0),
    (4, "pair", 0, 0, 1.0),
]

USER_SCORES = [
    (1, 0, 1.0),
    (2, 0, 1.0),
    (3, 0, 0.125),
    (3, 1, NAN),
    (4, 0, 0.125),
    (4, 0, 0.125),
    (5, 1, 0.25),
    (5, 1, 0.75),
    (6, 1, 0.5),
    (7, 2, 0.875),
    (8, 2, 0.0),
    (9, 3, None),
    (11, 3, 0.15),
    (999, 0, 0.5),
]

LEXICON = [
    ("灭火", "v"),
    ("灭火器", "n"),
    ("过期", "v"),
    ("通道", "n"),
    ("堵塞", "v"),
    ("已经", "d"),
    ("严重", "a"),
    ("更换", "v"),
    ("老化", "v"),
    ("电线", "n"),
    ("是否", None),
    ("今日", "t"),
    ("正常", "a"),
    ("畅通", "a"),
    ("LED灯", "n"),
    ("OK", "a"),
    ("ok", "a"),
    ("ab", "n"),
    ("123", "v"),
    ("检查", "v"),
    ("不得", "l"),
]

KEYWORD_LISTS = [
    ("bad", 1, "过期"),
    ("bad", 0, "电线"),
    ("bad", 5, "nowhere"),
    ("bad", 2, "."),
    ("good", 0, "过期"),
    ("good", 1, "OK"),
    ("good", 2, "更换"),
    ("good", 3, "更换"),
]

SAVED_TREES = [
    (0, 0, 1, "content_strlen", 5.0, None),
    (0, 0, 2, None, None, 0.5),
    (0, 0, 3, None, None, -0.25),
    (0, 2, 1, "jaccard", 0.25, None),
    (0, 2, 2, "unknown", 1.0, None),
    (0, 2, 3, None, None, 1.0),
    (3, 0, 1, "same_word", 0.0, 9.0),
    (3, 0, 3, "jaccard", None, None),
    (3, 0, 6, None, None, 9.0),
    (3, 1, 2, None, None, 9.0),
    (3, 2, 1, "content_in_level4", 0.5, None),
    (3, 2, 2, None, None, None),
    (3, 2, 3, None, None, -0.125),
]


def _make_vector(seed: int, dim: int) -> list[float]:
    return [
        (seed * (position + 3) % 17 - 8) / 8 * bool(seed) for position in range(dim)
    ]


EDGE_CASE_TABLES = {
    "hazard_reports": HAZARD_REPORTS,
    "user_profiles": USER_PROFILES,
    "tag_log": TAG_LOG,
    "report_uploads": [
        (index, index // 4, *record) for index, record in enumerate(_REPORT_RECORDS)
    ],
    "user_uploads": [
        (index, index // 4, *record) for index, record in enumerate(_USER_RECORDS)
    ],
    "report_scores": REPORT_SCORES,
    "user_scores": USER_SCORES,
    "lexicon": LEXICON,
    "keyword_lists": KEYWORD_LISTS,
    "word_vectors": [
        (word, _make_vector(seed, 32))
        for seed, word in enumerate(["正常", "过期", "通道", "老化", "，", "OK"])
    ],
    "tag_vectors": [
        (tag, _make_vector(seed, 24)) for seed, tag in enumerate([9, 7, 299, 5_000])
    ],
    "saved_trees": SAVED_TREES,
}
