from postsearch.operators.entities import extract_entities
from postsearch.schemas import TWEET


def test_entity_rules(spark):
    # Made-up post texts exercising the boundary rules.
    texts = [
        (1, "RT @Bob_1: #Héllo wörld #HELLO a#no &#x /#p e@mail.com"),
        (2, "see https://a.example/x?y=1 and http://b.example, https://c.example/#frag"),
        (3, "#ऴाधी #tag_1 @x @X"),
        (5, "no-break\u00a0https://n.example/p glued:https://no.example"),
        (4, None),
    ]
    rows = [(i, 1, None, t, "web", 0, 0, 0, 0, "low", "en", None) for i, t in texts]
    import datetime as dt
    rows = [r[:2] + (dt.datetime(2022, 9, 1),) + r[3:] for r in rows]
    df = spark.createDataFrame(rows + rows, TWEET)
    got = sorted(tuple(r) for r in extract_entities(df).collect())
    assert got == sorted([
        (1, "mention", "bob_1"), (1, "hashtag", "héllo"), (1, "hashtag", "hello"),
        (2, "url", "https://a.example/x?y=1"), (2, "url", "http://b.example,"),
        (2, "url", "https://c.example/#frag"),
        (3, "hashtag", "ऴाधी"), (3, "hashtag", "tag_1"), (3, "mention", "x"),
        (5, "url", "https://n.example/p"),
    ])
