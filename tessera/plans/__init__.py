"""Plans that build the feature tables, the panel and the reports on them."""
