"""DataFrame-in, DataFrame-out building blocks of the analytics and recommendation jobs."""
