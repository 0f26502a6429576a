"""Writers of the plan: a dated snapshot store and a versioned latest location."""
