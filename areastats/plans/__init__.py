"""Dataset jobs and the analyses built on them."""
