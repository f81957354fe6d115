"""Multi-stage batch runs over the raw, processed and transformed zones."""
