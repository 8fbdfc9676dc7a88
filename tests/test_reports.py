import os

import pytest

from shelfcast.plans import  reports, runs
from tests.conftest import data_root
from tests.oracle import assert_matches


def test_training_set_matches_sql(spark):
    from shelfcast.plans import modeling, modeling_sql

    folder = os.path.join(data_root(), "sf0.01")
    assert_matches(modeling.training_set(spark, folder), folder, modeling_sql.TRAINING_SET_SQL,
                   ["store_id", "item_id", "date"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    import math

    from shelfcast.plans import layers_sql
    from tests.oracle import duck

    folder = os.path.join(data_root(), scale)
    got = reports.approx_sales_quantiles(spark, folder).collect()
    con = duck(folder)
    groups = {"all": "TRUE", "regular": "promo = 0", "holiday": "promo = 1"}
    assert {r.grp for r in got} == set(groups)
    for r in got:
        cond = groups[r.grp]
        n, below, upto = con.sql(layers_sql.SILVER_CTE + f"""
            SELECT count(*), count(*) FILTER (WHERE sales < {r.value!r}), count(*) FILTER (WHERE sales <= {r.value!r})
            FROM silver WHERE {cond}""").fetchall()[0]
        assert n == r.n
        target = math.ceil(r.p * n)
        # Some rank of the returned value (below+1 .. upto) lies within 0.01 n of the target.
        assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n, (r, below, upto, target)
