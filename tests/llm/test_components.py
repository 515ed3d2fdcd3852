"""Components of links, and what is left of the tables made on the way."""

import pathlib

from spanline.llm.components import components
from spanline.session import checkpoint_root


def test_components_leave_only_their_last_table(spark):
    folder = pathlib.Path(checkpoint_root(spark)) / "spanline/llm/links"
    before = set(folder.glob("*"))
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 12)] + [(30, 20), (20, 25), (7, 7)], "a long, b long")
    roots = components(links)
    assert {r.id: r.root for r in roots.collect()} == {k: 1 for k in range(2, 13)} | {25: 20, 30: 20}
    assert len(set(folder.glob("*")) - before) == 1
