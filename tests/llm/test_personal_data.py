"""Personal data against plain expressions, on random texts made up for the test."""

import hashlib
import random
import re

from rillet.llm.queries import document_personal_data

PARTS = ["1000", "00256", "255", "0255", "256", "1", "10", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "+49 30 1234567",
         "+1 (555) 010-9999", "+12", "joe@mail.example", "a.b+c@x-y.org.", "@", "card", "phone", "é", "中", "\n", ".", ".", ".", ".", " ", " ", "-", "server"]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, sound)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if sound(m.group())]
    return sorted(found)


def test_base_spans(spark, tmp_path):
    rng = random.Random(11)
    texts = [None, "", "1000.1.1.1", "00255.1.1.1", "1.2.3.4.5.6.7.8", "server 10.0.0.1", *(
        "".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(800))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == k for s in spans) for k in ("email", "ip", "card", "phone")]
    assert {r.doc_id: r.n_likely for r in found}[5] == 1
