"""DataFrame transforms: page extraction, row conversion, reports, messages and audits."""
