"""Column-level building blocks: UTC calendar, exact pricing, form parsing and
permission maps.  All are built-in Spark expressions, so they run inside
whole-stage code generation."""
