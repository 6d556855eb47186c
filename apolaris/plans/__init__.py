"""The star schema: six dimension tables, two fact tables and the jobs that load them."""
