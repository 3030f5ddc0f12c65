"""A small made-up corpus: random words, copies, near copies, shared passages and odd rows."""

import random

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "one two"), (905, "a b a b " * 200),
       (906, "x" * 50_000), (907, "É ü 🙂 ▁ \x00 end"), (908, "a b a b " * 200)]


def texts(n: int = 60, seed: int = 3) -> list[tuple[int, str | None]]:
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 7))) for _ in range(900)]
    some = lambda k: [pick.choice(words) for _ in range(k)]
    passage, rows = some(60), []
    for i in range(n):
        kind, body = i % 6, some(pick.randint(20, 260))
        if kind == 1 and rows:  # near copy: a few words replaced
            body = pick.choice(rows)[1].split()
            for _ in range(pick.randint(0, 8)):
                body[pick.randrange(len(body))] = pick.choice(words)
        elif kind == 2:
            at = pick.randrange(len(body))
            body[at:at] = passage
        elif kind == 3 and rows:
            body = pick.choice(rows)[1].split()
        rows.append((i, pick.choice([" ", "\n"]).join(body)))
    return rows + ODD


def documents(spark, rows=None):
    """With extra columns whose names the operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "x", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, spans string, node int")
