"""Retail jobs: table specs, per-question queries, the stored gold layer, medallion pipeline, campaign enrolment, incremental maintenance and reference SQL."""
