SELECT * FROM final_order_docs
