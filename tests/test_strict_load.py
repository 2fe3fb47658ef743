"""Strict CSV loads: every record is either accepted with its values or rejected with its text."""

from strata.plans.schemas import REVIEWS_EXPORT
from strata.session import fresh_path
from strata.sources.strict import load_strictly


def test_damaged_records_are_kept_with_their_reason(spark):
    # Made-up records, damaged on purpose.
    good = ['1,"ann",7,"two\nlines, a ""quote"" and é",9,"{}","l"', '2,,,"",,,', ',"x",3,"\r\n",0,"a\\","b"']
    bad = {
        '50,"ann",7,"no\nlink",9,"{}"': (50, "fields"), '51,"a",7,"t",9,"{}","l",x': (51, "fields"), '52,"a",n/a,"t",9,"{}","l"': (52, "anime_uid"),
        '53,"a",7,"t",ten,"{}","l"': (53, "score"), 'u1,"a",n/a,"t",1,"{}","l"': (None, "uid"), "just words": (None, "fields"),
    }
    header = ",".join(REVIEWS_EXPORT.names)
    path = fresh_path(spark, "csv")
    files = ["\n".join([header, good[0], *bad, good[1]]), header, "\n".join([header, good[2]])]
    spark.createDataFrame([(f,) for f in files], "value string").repartition(3).write.text(path)
    accepted, rejected = load_strictly(spark, path, REVIEWS_EXPORT)
    assert sorted((tuple(r) for r in accepted.collect()), key=str) == sorted([
        (1, "ann", 7, 'two\nlines, a "quote" and é', 9, "{}", "l"), (2, None, None, "", None, None, None), (None, "x", 3, "\r\n", 0, "a\\", "b"),
    ], key=str)
    assert {r.record: (r.uid, r.reason) for r in rejected.collect()} == bad
