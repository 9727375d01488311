"""Prompts for the assistant that answers questions about the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
    struct,
    transform,
)

# The prompt's two Vietnamese labels: "Earlier context:" and "Current question: ".
HISTORY_LABEL = "Ngữ cảnh trước đó:"
QUESTION_LABEL = "Câu hỏi hiện tại: "


def build_prompts(
    messages: DataFrame,
    history_label: str = HISTORY_LABEL,
    question_label: str = QUESTION_LABEL,
) -> DataFrame:
    """Build a prompt per conversation from the latest user question and the history up to and including it.

    The question is selected with a max aggregate and later messages are filtered out, so only text
    that ends up in the prompt is collected into a single row.
    """
    message = struct("turn", "role", "text")
    messages = messages.dropna(subset=["turn", "role", "text"])
    user_messages = messages.where(col("role") == "user")
    questions = user_messages.groupBy("conv_id").agg(F.max(message).alias("question"))
    # The question sorts last among the user messages in its turn, so the cutoff can omit the text.
    cutoffs = questions.select(
        "conv_id", col("question").dropFields("text").alias("cut_off")
    )
    lines = transform(
        sort_array(collect_list(message)),
        lambda msg: concat_ws(": ", msg.role, msg.text),
    )
    histories = (
        messages.join(cutoffs, "conv_id")
        .where(struct("turn", "role") <= col("cut_off"))
        .groupBy("conv_id")
        .agg(count("*").alias("message_count"), lines.alias("lines"))
    )
    question = concat(lit(question_label), "question.text")
    return histories.join(questions, "conv_id").select(
        "conv_id",
        col("question.turn").alias("question_turn"),
        "message_count",
        concat_ws("\n", lit(history_label), "lines", question).alias("prompt"),
    )
