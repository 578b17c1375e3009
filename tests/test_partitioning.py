"""Results do not depend on how the input is split into partitions."""

import os

from orgledger.operators import pages as PG
from orgledger.operators import registry as RG
from orgledger.operators import store as ST
from orgledger.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_results_independent_of_partitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    archive = read_table(spark, d, "fetched_pages")
    files, reg = read_table(spark, d, "extract_files"), read_table(spark, d, "registry")
    prof, writes = read_table(spark, d, "profiles"), read_table(spark, d, "profile_writes")
    for n in (1, 7):
        a = archive.repartition(n, "ein")
        assert _rows(PG.profile_extract(a)) == _rows(PG.profile_extract(archive))
        r = reg.repartition(n)
        assert _rows(RG.latest_per_ein(files, r)) == _rows(RG.latest_per_ein(files, reg))
        w = writes.repartition(n)
        assert _rows(ST.upsert_replace(prof, w)) == _rows(ST.upsert_replace(prof, writes))
        assert _rows(ST.insert_ignore(prof.repartition(n), w)) == _rows(ST.insert_ignore(prof, writes))
