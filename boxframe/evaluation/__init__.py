"""Object detection metrics, built on the matchers in `boxframe.operators.matching`."""
