"""The per-link report survives its JSON lines round trip exactly."""

import os

import pytest

from hopdelta.plans import jobs
from hopdelta.sources.schemas import LINK_REPORT


def rows(df):
    return sorted(df.select(*[f.name for f in LINK_REPORT.fields]).collect(), key=lambda r: (r.link.ip1, r.link.ip2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_report_reads_back_equal(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    written = jobs.write_link_evolution_job(spark, sf)
    direct = jobs.link_evolution_job(spark, sf)
    got, want = rows(written), rows(direct)
    assert len(want) > 0
    assert got == want
