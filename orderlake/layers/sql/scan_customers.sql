SELECT _id.oid, * EXCLUDE (_id) FROM customer_docs
