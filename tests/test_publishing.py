"""Published report figures equal those of each report run on its own."""

from __future__ import annotations

import pytest

from starmart import queries
from starmart.plans.loads import LoadRejected
from starmart.plans.publishing import PUBLISHED, TABLE
from starmart.sources.warehouse import Warehouse


def test_published_figures_equal_the_reports_and_survive_a_failed_run(spark, sf_small, data_root, tmp_path):
    root = str(tmp_path / "w")
    got = sorted(tuple(r) for r in queries.publish_reports(spark, sf_small, root).fillna("-", "item").collect())
    want = []
    for report in PUBLISHED:
        for row in getattr(queries, report.__name__)(spark, sf_small).collect():
            (_, item), *measures = row.asDict().items()
            want += [(report.__name__, "-" if item is None else str(item), name, value) for name, value in measures]
    assert got == sorted(want)
    # The odd sample repeats keys, so its gold load is rejected.
    with pytest.raises(LoadRejected):
        queries.publish_reports(spark, str(data_root / "odd"), root)
    assert Warehouse(spark, root).read("gold", TABLE).count() == len(want)
