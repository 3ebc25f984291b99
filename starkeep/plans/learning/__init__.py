"""Models trained on shipped orders: discounts, late shipments, segments, demand, recommendations."""
