"""Held-out accuracy of the classifiers, licence labels and the mix, on invented texts."""

import random

from roster_engine.llm import licenses, mixing, quality, toxicity

WORDS = ["the", "of", "and", "to", "a", "in"] * 6 + [f"{a}{b}{c}" for a in "brst" for b in ("al", "en", "or") for c in ("ta", "ne", "li")]


def prose(draw, n):
    words = [draw.choice(WORDS) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def test_quality_finds_faults_without_labels(spark):
    draw = random.Random(1)
    faults = [str.upper, lambda t: t.replace(" ", "### "), lambda t: " ".join(w for w in t.split()[:20] for _ in range(9))]
    rows = [(i, faults[i % 3](prose(draw, 80)) if i % 10 == 0 else prose(draw, 80), int(i % 10 > 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    found = {r.doc_id: r.kept for r in quality.quality_per_document(docs).collect()}
    assert all(found[i] for i, _, good in rows if good)
    assert sum(not found[i] for i, _, good in rows if not good) >= 0.9 * 150


def test_quality_judges_short_texts(spark):
    """Made-up texts of 1 to 19 words: clean ones stay, and most with a mark after each word go."""
    draw = random.Random(6)
    spoil = lambda text: text.replace(" ", "### ")
    rows = [(i, prose(draw, 80) if i % 8 else spoil(prose(draw, 80))) for i in range(1200)]
    rows += [(2000 + i, prose(draw, 1 + i % 19).capitalize() + ".") for i in range(190)]
    rows += [(3000 + i, spoil(prose(draw, 5 + i % 15))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.kept for r in quality.quality_per_document(docs).collect()}
    assert all(found[2000 + i] for i in range(190))
    assert sum(not found[3000 + i] for i in range(150)) >= 0.8 * 150


def test_quality_keeps_clean_prose_in_other_scripts(spark):
    """Made-up texts of common words; Chinese and Thai put spaces between phrases only."""
    scripts = [
        "في من على إلى أن هذا التي كان عن مع كل بعد بين هو هي ما لا قد المدينة الكتاب الناس العمل اليوم البيت",
        "של את על לא זה הוא היא עם כל אני גם כי אם או יש אין בית ספר ילדים היום אנשים עבודה מדינה חדשה",
        "के में है की और से का को यह वह पर था एक नहीं लिए साथ बच्चे किताब शहर लोगों पानी सुबह स्कूल काम",
        "今天天气很好 我们一起去学校 他在图书馆看书 城市里有很多人 孩子们喜欢喝水 明天早上再见",
        "วันนี้อากาศดีมาก เราไปโรงเรียนด้วยกัน เขาอ่านหนังสือที่บ้าน เด็กชอบดื่มน้ำ ในเมืองมีคนมาก",
    ]
    draw = random.Random(4)
    rows = [(i, prose(draw, 80) if i % 10 else prose(draw, 80).upper()) for i in range(1000)]
    for i in range(250):
        runs = ["".join(draw.choices(scripts[i % 5].split(), k=3 if i % 5 > 2 else 1)) for _ in range(80)]
        rows.append((1000 + i, " ".join(runs)))
    found = {r.doc_id: r.kept for r in quality.quality_per_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [sum(found[1000 + i] for i in range(k, 250, 5)) for k in range(5)] == [50] * 5
    assert sum(not found[i] for i in range(0, 1000, 10)) >= 90


def test_toxicity_learns_pairs(spark):
    """Made-up marks: text is toxic where `zork` meets `gruppa`, harmless where either stands alone."""
    draw = random.Random(2)
    rows = []
    for i in range(3000):
        marks = draw.choice([[], ["zork"], ["gruppa"], ["zork", "gruppa"]])
        words = prose(draw, 30).split() + marks
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(len(marks) == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_per_document(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    held = [r for r in found if r.held_out]
    assert 600 < len(held) < 900
    assert sum(r.predicted == rows[r.doc_id][2] for r in held) >= 0.97 * len(held)


def test_licences_by_phrase_and_by_template(spark):
    texts = {
        0: "x Under THE mit-license, and again under the mit license",
        1: "Apache License, Version 2.0",
        2: "All rights\nreserved",
        3: "text " * 300 + "ALL rights reserved. " + "text " * 300,
        4: "This work is licensed under the GNU General Public License, version 3.",
        5: "under the mit. license mit",
        6: "word\n" * 90 + "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software",
        7: "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        8: "All members have voting rights. Front seats are reserved for families.",
        9: "MIT released a study under which students renew the license each year with the town.",
    }
    rows = licenses.licenses_per_document(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert found == {
        0: (2, 1, 7, "mit", "mit"),
        1: (1, 0, 0, "apache-2", "apache-2"),
        2: (0, None, None, "", "all-rights-reserved"),
        3: (0, None, None, "", "all-rights-reserved"),
        4: (0, None, None, "", "gpl-3"),
        5: (1, 0, 0, "mit", "mit"),
        6: (0, None, None, "", "mit"),
        7: (0, None, None, "", "bsd"),
        8: (0, None, None, "", ""),
        9: (0, None, None, "", ""),
    }


def test_licence_join_equals_a_comparison_of_all_blocks(spark):
    """Invented notices of 3 to 200 words, planted whole, wrapped, thinned out, shuffled or torn apart."""
    draw = random.Random(8)
    notices = {f"n{n}": (" ".join(f"w{draw.randrange(2 * n)}" for _ in range(n)),) for n in (3, 9, 40, 200)}
    texts = []
    for i in range(240):
        words = draw.choice(list(notices.values()))[0].split()
        if i % 4 == 1:
            words = [w for w in words if draw.random() > 0.1]
        if i % 4 == 2:
            words = [x for w in words for x in [w, *["so"] * (draw.random() < 0.25)]]
        if i % 4 == 3:
            draw.shuffle(words)
        before, after = ([f"w{draw.randrange(400)}" for _ in range(draw.randrange(150))] for _ in range(2))
        texts.append((i, draw.choice([" ", "\n"]).join(before + words * (1 + i % 2) + after)))
    wanted = {}
    for i, text in texts:
        words, wanted[i] = text.split(), set()
        for label, (notice,) in notices.items():
            size, distinct = len(notice.split()) * 5 // 4 + 1, set(notice.split())
            blocks = (set(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))
            if any(10 * len(block & distinct) >= 9 * len(distinct) for block in blocks):
                wanted[i].add(label)
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), phrases={}, templates=notices).collect()
    assert {r.doc_id: {s.label for s in r.spans} for r in found} == wanted
    assert all(s.last_word < r.n_words for r in found for s in r.spans)
    assert set.union(*wanted.values()) == set(notices) and 100 < sum(map(len, wanted.values())) < 480


def test_mix_fills_targets_and_keeps_limits(spark):
    draw = random.Random(3)
    sizes = {"a": 20, "b": 900, "c": 300, None: 400}
    rows = [(i, " w" * draw.randint(1, 50), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_report(docs).collect()
    source = {i: s for i, _, s in rows}
    taken, target = {}, {source[r.doc_id]: (r.target, r.source_size) for r in found}
    for r in found:
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    assert target["a"][0] == 3 * target["a"][1]  # clamped
    assert abs(sum(t for t, _ in target.values()) - sum(s for _, s in target.values())) < 1e-6
    assert target["b"][0] / target["c"][0] == 2 and target[None][0] / target["c"][0] == 5 or target[None][0] == 3 * target[None][1]
    assert all(abs(taken[s] - t) <= 2 for s, (t, _) in target.items())
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_report(docs.repartition(7)).collect()))
    assert mixing.mix_documents(docs).count() == sum(r.taken // r.size for r in found)
