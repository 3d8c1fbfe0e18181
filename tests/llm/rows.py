"""Small invented documents with copies, shared passages and odd rows."""

import random

DDL = "doc_id long, text string, lang string, source string, block int, part int, row string"


def words(rng, n):
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n)]


def documents(seed=1):
    """Rows under column names that the operators also use themselves."""
    rng = random.Random(seed)
    passage, long = words(rng, 40), words(rng, 3000)
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d e", "A b\tc d  e", "x" * 700, "ab" * 500]
    for k in range(40):
        own = words(rng, rng.randint(5, 150))
        if k % 3 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage[rng.randint(0, 9) : rng.randint(25, 40)]
        texts.append(" ".join(own))
        if k % 5 == 0:
            near = list(own)
            near[rng.randrange(len(near))] = "changed"
            texts += [" ".join(near), " ".join(own), "\n".join(own).upper()]
    texts += [" ".join(long), " ".join(long[:2900] + words(rng, 50))]
    rows = [(k, t, rng.choice(["en", "fr", None]), rng.choice(["s0", "s0", "s1", None]), 1, 2, "r") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows
