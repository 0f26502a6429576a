"""End-to-end compositions: the base plan, the full replenishment plan and the job
that writes them."""
