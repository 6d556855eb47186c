"""Reports on the star schema and the claims extract. Those that take a ``star`` also run on a published release."""
