"""Reports on revenue, demand, fares and timing over the silver and gold tables."""
