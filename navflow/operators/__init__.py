"""DataFrame -> DataFrame building blocks of the valuation and NAV jobs."""
