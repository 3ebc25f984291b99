"""Reports that join shipped orders to the dimension versions in effect at order time."""
