from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import Stopped
from tickerloom.session import materialize, run_concurrently, scratch_scope


def is_materialised(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def create_scratch_table():
        return materialize(spark.range(0, 3, 1, 1))

    unscoped_df = create_scratch_table()
    with scratch_scope():
        (outer_df,) = run_concurrently(spark, create_scratch_table)
        with pytest.raises(Stopped), scratch_scope():
            inner_df = create_scratch_table()
            raise Stopped
        assert is_materialised(outer_df) and not is_materialised(inner_df)
    assert is_materialised(unscoped_df) and not is_materialised(outer_df)
    assert is_materialised(create_scratch_table())
