import numpy as np
import pandas as pd
import pytest
from encorec.plans import access_encoding as ae


def _numpy_scores(rows: pd.DataFrame, a: str, b: str, tfidf: bool = True) -> dict:
    r = rows[rows[a].notna()].copy()
    r[b] = r[b].map(lambda v: "nan" if pd.isna(v) else str(int(v)) if not isinstance(v, str) else v)
    r[a] = r[a].map(lambda v: str(int(v)) if not isinstance(v, str) else v)
    m = pd.crosstab(r[a], r[b]).astype(float)
    x = m.values
    if tfidf:
        n = x.shape[0]
        df = (x > 0).sum(axis=0)
        x = x * (np.log((1 + n) / (1 + df)) + 1)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    v = vt[0] * np.sign(vt[0].sum())
    return dict(zip(m.index, x @ v)), s


def test_svd_pair_encode_rows(spark, sf_dir):
    out = ae.svd_pair_encode(spark, sf_dir).toPandas()
    stack = ae.train_test_stack(spark, sf_dir).toPandas()
    assert len(out) == len(stack)
    m = out.merge(stack, on=["request_id", "split"])
    assert m[m.resource.isna()].score.isna().all()
    assert (m[m.resource.notna()].score >= 0).all()
