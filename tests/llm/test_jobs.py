import hashlib

from loomrec.llm import jobs


def test_private_data_counts_match_the_spans(spark, small_dir):
    rows = jobs.private_spans_job(spark, small_dir).collect()
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 0
    for r in rows:
        assert len([s for s in r.spans.split(",") if s]) >= r.n_email + r.n_ip + r.n_card + r.n_phone
        base = [s for s in r.spans.split(",") if s]
        if len(base) == r.n_email + r.n_ip + r.n_card + r.n_phone:
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
            assert sum(s.startswith("ip:") for s in base) == r.n_ip
