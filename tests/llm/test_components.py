"""Connected components of long chains, hubs and odd links."""

from postlens.llm.components import connected_components


def test_chain_hub_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 560)] + [(560, 559), (559, 560), (500, 501)]
    odd = [(7, 7), (None, 3), (4, None)]
    links = spark.createDataFrame(chain + hub + odd, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == dict.fromkeys(range(100, 161), 100) | dict.fromkeys(range(500, 561), 500)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0
