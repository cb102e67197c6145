import math
import os

import duckdb

from featurewright.plans.credit import application as A


def kurt(vals):
    n = len(vals)
    if n < 4:
        return None
    m = sum(vals) / n
    m2 = sum((v - m) ** 2 for v in vals) / n
    m4 = sum((v - m) ** 4 for v in vals) / n
    if m2 == 0:
        return 0.0
    g2 = m4 / m2 ** 2 - 3
    return (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_row_statistics_brute_force(spark, sf01):
    got = {r["SK_ID_CURR"]: r for r in A.application_row_statistics(spark, sf01).collect()}
    path = os.path.join(sf01, "applications.parquet")
    cols = ["SK_ID_CURR", *A.DOC_FLAGS, *A.LIVE_FLAGS, *A.EXT_SOURCES]
    rows = duckdb.sql(f"SELECT {', '.join(cols)} FROM '{path}' WHERE coalesce(CODE_GENDER <> 'XNA', true) "
                      "AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) "
                      "AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)").fetchall()
    stds = {}
    for r in rows:
        ext = [v for v in r[27:30] if v is not None]
        if len(ext) >= 2:
            m = sum(ext) / len(ext)
            stds[r[0]] = math.sqrt(sum((v - m) ** 2 for v in ext) / (len(ext) - 1))
    mean_std = sum(stds.values()) / len(stds)
    assert len(got) == len(rows)
    for r in rows:
        doc = [float(v) for v in r[1:21] if v is not None]
        live = [float(v) for v in r[21:27] if v is not None]
        ext = [v for v in r[27:30] if v is not None]
        g = got[r[0]]
        assert close(g["NEW_DOC_IND_AVG"], sum(doc) / len(doc))
        assert close(g["NEW_DOC_IND_KURT"], kurt(doc))
        assert close(g["NEW_LIVE_IND_SUM"], float(sum(live)))
        assert close(g["NEW_LIVE_IND_KURT"], kurt(live))
        assert close(g["NEW_EXT_SOURCES_MEAN"], sum(ext) / len(ext) if ext else None)
        assert close(g["NEW_EXT_SOURCES_PROD"], math.prod(ext) if ext else None)
        assert close(g["NEW_EXT_SOURCES_MAX"], max(ext) if ext else None)
        assert close(g["NEW_EXT_SOURCES_MIN"], min(ext) if ext else None)
        assert close(g["NEW_EXT_SOURCES_STD"], stds.get(r[0], mean_std))
