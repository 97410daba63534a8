"""Change log and asset table maintenance: change detection, upserts, rebuilds and audits."""
