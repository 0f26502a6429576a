"""DataFrame -> DataFrame operators of the purchasing report and its analyses."""
