"""Helpers for building Spark SQL expression strings."""


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    The optimiser inlines a projected column into a lambda that uses it, where it is recomputed
    for every element. It never inlines the variable of another lambda.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive scan of an array with an associative ``combine``, such as ``"{} + {}"``.

    Appending to an array copies it, so a sequential scan is quadratic. Doubling the stride
    (Hillis-Steele) takes log n passes.
    """
    stride = "shiftleft(1, pass)"
    combined = combine.format("own", f"partial[place - {stride}]")
    pass_expr = (
        f"transform(partial, (own, place) -> if(place < {stride}, own, {combined}))"
    )
    passes = "sequence(0, int(log2(greatest(size(terms), 1))))"
    return let(
        "terms", values, f"aggregate({passes}, terms, (partial, pass) -> {pass_expr})"
    )
