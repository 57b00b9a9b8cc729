"""Column-level helpers: JSON images, strict comparisons, statistics, topics,
labels and vectors. Every helper returns a Spark ``Column`` built from
built-in functions, so it stays inside whole-stage code generation."""
