"""The customer and product dimensions: entities, change extracts, loads and presentation."""

from starkeep.plans.dimensions.customer import CUSTOMER
from starkeep.plans.dimensions.product import PRODUCT

DIMENSIONS = (CUSTOMER, PRODUCT)
