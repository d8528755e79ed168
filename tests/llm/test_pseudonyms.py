"""All personal data here is made up for the tests."""

import datetime
import ipaddress
import re

from pyspark.sql import functions as F

from snapkeep.llm import pseudonyms
from tests.llm.rows import ODD_TEXTS, collected, documents

SAMPLES = {
    "4041894974608795": r"404189\d{10}",
    "4539 1488 0343 6467": r"4539 14\d\d \d{4} \d{4}",
    "378282246310005": r"378282\d{9}",
    "+1 (988) 555-2485": r"\+1 \(9\d\d\) 5\d\d-\d{4}",
    "42.144.35.254": r"\d+\.\d+\.\d+\.\d+",
    "219-09-9999": r"219-\d\d-\d{4}",
    "1987-02-28": r"(19|20)\d\d-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.(19|20)\d\d",
    "jane.doe@mail.example.com": r"user\.[0-9a-f]{12}@mail\.[0-9a-f]{8}\.invalid",
    "12/31/1999": r"\d\d/\d\d/(19|20)\d\d",
    "+49 30 12345678": r"\+49 30 12\d{6}",
    "+4915112345678": r"\+4915112\d{6}",
    "DE89370400440532013000": r"DE\d\d37040044053\d{7}",
    "GB29 NWBK 6016 1331 9268 19": r"GB\d\d NWBK 6016 1331 \d{4} \d\d",
    "MT84MALT011000012345MTLCAST001S": r"MT\d\dMALT\d{12}MTLCAST\d{3}S",
    "2001:db8:85a3:0:0:8a2e:370:7334": r"2001:db8(:[0-9a-f]{1,4}){6}",
    "2001:DB8:85A3::8a2e:370:7334": r"2001:db8(:[0-9a-f]{1,4}){6}",
    "fe80::1": r"fe80:0(:[0-9a-f]{1,4}){6}",
}
NOT_PERSONAL = ["4041894974608796", "1987-02-30", "300.1.2.3", "000-12-3456", "Version 2.0", "3.14159", "a@b", "12345", "1.2.3.4.5"]
NOT_PERSONAL += ["13/13/1999", "DE88370400440532013000", "2001:12:30", "2001:db8::1::2", "fd00:::1", "std::fe80::x", "at 12:30:45", "2023::", "+1 234"]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_their_links(spark):
    texts = [f"Ask {value}, or {value}." for value in SAMPLES] + [f"({value})" for value in SAMPLES]
    found = collected(pseudonyms.pseudonymise(documents(spark, texts), "key", count="n"))
    other = collected(pseudonyms.pseudonymise(documents(spark, texts), "other key"))
    for k, (value, form) in enumerate(SAMPLES.items()):
        new = found[len(SAMPLES) + k]["text"][1:-1]
        assert re.fullmatch(form, new) and new != value, (value, new)
        assert found[k]["text"] == f"Ask {new}, or {new}." and found[k]["n"] == 2
        assert other[k]["text"] != found[k]["text"]
        if k < 3:
            assert luhn(new)
        if k == 4:
            assert all(int(x) < 256 for x in new.split("."))
        if k == 6:
            datetime.date.fromisoformat(new)
        if value == "12/31/1999":
            datetime.datetime.strptime(new, "%m/%d/%Y")
        if value[:2].isupper() and value[2:4].isdigit():
            turned = new.replace(" ", "")[4:] + new[:4]
            assert int("".join(str(int(c, 36)) for c in turned)) % 97 == 1
        if ":" in value:
            ipaddress.IPv6Address(new)
    as_text = {value: found[len(SAMPLES) + k]["text"] for k, value in enumerate(SAMPLES)}
    assert as_text["2001:db8:85a3:0:0:8a2e:370:7334"] == as_text["2001:DB8:85A3::8a2e:370:7334"]


def test_texts_without_personal_data_stay(spark):
    texts = [*ODD_TEXTS, *NOT_PERSONAL]
    docs = documents(spark, texts)
    found = pseudonyms.pseudonymise(docs, "key")
    assert found.columns == docs.columns
    assert [r["text"] for _, r in sorted(collected(found).items())] == texts
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0


def test_columns_of_any_name_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([("1987-02-28", "a", "b")] * 2, "text string, __found string, `_` string")
    found = pseudonyms.pseudonymise(docs, "key", count="n").collect()
    assert found[0] == found[1] and found[0][1:] == ("a", "b", 1) and found[0].text != "1987-02-28"


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(17 * 43).select(pseudonyms.feistel(F.col("id") % 17, F.floor(F.col("id") / 17), 17, 43, "key").alias("p"))
    found = {(r.p.x, r.p.y) for r in pairs.collect()}
    assert found == {(x, y) for x in range(17) for y in range(43)}


def test_runs_on_the_jvm_alone(spark):
    plan = pseudonyms.pseudonymise(documents(spark, ["a"]), "key")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
