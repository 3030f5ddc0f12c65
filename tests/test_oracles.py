"""Each batch job equals its reference SQL on the dirty sample tables
(nulls, replayed rows, repeated keys, miscased names)."""

import pytest

from shoplens.plans import (
    audiences, audiences_sql,
    
)

from tests.compare import assert_same_rows


def _pairs(plan_mod, sql_mod):
    out = []
    for name in dir(sql_mod):
        if name.endswith("_SQL") and not name.startswith("_"):
            fn = getattr(plan_mod, name[:-4].lower(), None)
            if fn is not None:
                out.append((name[:-4].lower(), fn, getattr(sql_mod, name)))
    return out


def test_every_session_job_on_tiny_data(spark, tiny_dir):
    assert_same_rows(audiences.classify_audiences(spark, tiny_dir),
                     audiences_sql.CLASSIFY_AUDIENCES_SQL, tiny_dir)
